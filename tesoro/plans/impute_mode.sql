-- Missing record class and budget type filled with the most frequent value (ties to the smallest).
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1),
m1 AS (SELECT clase_reg AS v FROM cur WHERE clase_reg IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
m2 AS (SELECT tipo_pres AS v FROM cur WHERE tipo_pres IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT order_id, coalesce(clase_reg, (SELECT v FROM m1)) AS clase_reg, coalesce(tipo_pres, (SELECT v FROM m2)) AS tipo_pres
FROM cur
