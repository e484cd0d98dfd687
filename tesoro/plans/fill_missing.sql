-- Missing description as empty text, missing record class as 'Indefinido'.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
SELECT order_id, coalesce(descripcion, '') AS descripcion, coalesce(clase_reg, 'Indefinido') AS clase_reg FROM cur
