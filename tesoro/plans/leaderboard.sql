-- Studies ranked by the test score stored with their best trial.
WITH d AS (SELECT DISTINCT * FROM trials WHERE state = 'COMPLETE' AND value IS NOT NULL),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY study ORDER BY CASE WHEN direction = 'minimize' THEN value ELSE -value END, trial) = 1),
s AS (SELECT study, trial, params AS best_params, value AS validation_score,
             TRY_CAST(json_extract(user_attrs, '$.test_score') AS DOUBLE) AS test_score FROM b)
SELECT (row_number() OVER (ORDER BY test_score DESC NULLS LAST, study))::INTEGER AS rank, * FROM s
