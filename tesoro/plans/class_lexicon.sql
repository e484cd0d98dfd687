-- Occurrences of each lower-case alphanumeric non-stop token per class.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1), t AS (
  SELECT class, unnest(regexp_extract_all(lower(descripcion), '[a-z0-9]+')) AS token FROM cur WHERE class IS NOT NULL)
SELECT class, token, count(*) AS n FROM t
WHERE token NOT IN (SELECT word FROM stopword_list WHERE lang = 'es')
GROUP BY class, token
