-- Position of the largest probability (NaN below every number), lowest position on ties.
SELECT score_id, (list_position(proba, list_max(list_filter(proba, lambda x: NOT isnan(x)))) - 1)::INTEGER AS pred,
  list_max(list_filter(proba, lambda x: NOT isnan(x))) AS max_p
FROM model_scores WHERE proba IS NOT NULL AND len(list_filter(proba, lambda x: NOT isnan(x))) > 0
