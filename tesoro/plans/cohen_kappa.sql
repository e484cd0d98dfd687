-- Cohen's kappa per model, scenario and split, from per-label marginals.
WITH s AS (SELECT *, coalesce(predicted, list_position(proba, list_max(list_filter(proba, lambda x: NOT isnan(x)))) - 1) AS pred FROM model_scores), p AS (SELECT * FROM s WHERE pred IS NOT NULL),
m AS (
  SELECT task, model, scenario, split, label, sum(r) AS r, sum(c) AS c, sum(d) AS d FROM (
    SELECT task, model, scenario, split, actual AS label, 1 AS r, 0 AS c, (actual = pred)::INTEGER AS d FROM p
    UNION ALL
    SELECT task, model, scenario, split, pred AS label, 0 AS r, 1 AS c, 0 AS d FROM p) GROUP BY ALL),
g AS (SELECT task, model, scenario, split, sum(r) AS n, sum(d) AS diag, sum(r * c) AS rc FROM m GROUP BY ALL)
SELECT task, model, scenario, split,
  CASE WHEN (n * n - rc) / n <> 0 THEN 1 - (n - diag) / ((n * n - rc) / n) END::DOUBLE AS kappa
FROM g
