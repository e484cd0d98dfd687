-- The best finished trial per study by value and direction, ties to the smaller trial.
WITH d AS (SELECT DISTINCT * FROM trials WHERE state = 'COMPLETE' AND value IS NOT NULL)
SELECT study, trial, value, params FROM d
QUALIFY row_number() OVER (PARTITION BY study ORDER BY CASE WHEN direction = 'minimize' THEN value ELSE -value END, trial) = 1
