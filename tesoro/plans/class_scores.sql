-- Every current order times every class: the sum over its tokens of the class's token counts.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1),
t AS (SELECT order_id, class, unnest(regexp_extract_all(lower(coalesce(descripcion, '')), '[a-z0-9]+')) AS token FROM cur),
k AS (SELECT * FROM t WHERE token NOT IN (SELECT word FROM stopword_list WHERE lang = 'es')),
lex AS (SELECT class, token, count(*) AS n FROM k WHERE class IS NOT NULL GROUP BY ALL),
tf AS (SELECT order_id, token, count(*) AS tf FROM k GROUP BY ALL),
sparse AS (SELECT order_id, lex.class, sum(tf * n) AS score FROM tf JOIN lex USING (token) GROUP BY ALL),
grid AS (SELECT order_id, c.class FROM cur, (SELECT DISTINCT class FROM cur WHERE class IS NOT NULL) c)
SELECT grid.order_id, grid.class, coalesce(sparse.score, 0)::BIGINT AS score
FROM grid LEFT JOIN sparse ON grid.order_id = sparse.order_id AND grid.class = sparse.class
