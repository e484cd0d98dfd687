-- Lower-cased non-whitespace tokens.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
SELECT order_id, regexp_extract_all(lower(coalesce(descripcion, '')), '\S+') AS tokens,
  len(regexp_extract_all(lower(coalesce(descripcion, '')), '\S+'))::INTEGER AS n_tokens FROM cur
