-- Smoothed, L2-normalised TF-IDF weights.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1),
t AS (SELECT order_id, unnest(regexp_extract_all(lower(coalesce(descripcion, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM cur),
tf AS (SELECT order_id, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM cur),
raw AS (SELECT order_id, term, tf * (ln((1 + n.n) / (1 + df)) + 1) AS raw FROM tf JOIN df USING (term), n)
SELECT order_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY order_id)) AS weight FROM raw
