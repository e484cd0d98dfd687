-- Trial numbers 0..99 of each study not finished, with the reason.
WITH d AS (SELECT DISTINCT * FROM trials),
st AS (SELECT study, trial, max((state IN ('COMPLETE', 'PRUNED', 'FAIL'))::INTEGER) AS done,
              max((state = 'RUNNING')::INTEGER) AS running FROM d GROUP BY ALL),
planned AS (SELECT study, unnest(range(0, 100))::INTEGER AS trial FROM (SELECT DISTINCT study FROM d))
SELECT planned.study, planned.trial, CASE WHEN st.running = 1 THEN 'running' ELSE 'missing' END AS reason
FROM planned LEFT JOIN st USING (study, trial) WHERE coalesce(st.done, 0) = 0
