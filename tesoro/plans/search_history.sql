-- Each finished trial's value and the best value so far, per study.
WITH d AS (SELECT DISTINCT study, trial, direction, value FROM trials WHERE state = 'COMPLETE' AND value IS NOT NULL)
SELECT study, trial, value,
  CASE WHEN direction = 'minimize'
       THEN min(value) OVER (PARTITION BY study ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       ELSE max(value) OVER (PARTITION BY study ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS best_so_far
FROM d
