-- The 10,000 most frequent terms, indexed alphabetically, with term and document counts.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1),
t AS (SELECT order_id, unnest(regexp_extract_all(lower(coalesce(descripcion, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM cur),
s AS (SELECT term, count(*) AS tf, count(DISTINCT order_id) AS df FROM t GROUP BY term),
k AS (SELECT * FROM s ORDER BY tf DESC, term LIMIT 10000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS index, tf, df FROM k
