-- Confusion counts over labels seen on either side, zero cells included.
WITH s AS (SELECT *, coalesce(predicted, list_position(proba, list_max(list_filter(proba, lambda x: NOT isnan(x)))) - 1) AS pred FROM model_scores), p AS (SELECT * FROM s WHERE pred IS NOT NULL),
labels AS (SELECT DISTINCT task, model, scenario, split, actual AS label FROM p
           UNION SELECT DISTINCT task, model, scenario, split, pred AS label FROM p),
grid AS (SELECT a.task, a.model, a.scenario, a.split, a.label AS actual, b.label AS predicted
         FROM labels a JOIN labels b USING (task, model, scenario, split)),
cnt AS (SELECT task, model, scenario, split, actual, pred AS predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT grid.task, grid.model, grid.scenario, grid.split, grid.actual, grid.predicted, coalesce(cnt.n, 0) AS n
FROM grid LEFT JOIN cnt USING (task, model, scenario, split, actual, predicted)
