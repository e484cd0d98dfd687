-- One space at each ASCII letter/digit boundary.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
SELECT order_id,
  regexp_replace(regexp_replace(descripcion, '([A-Za-z])([0-9])', '\1 \2', 'g'), '([0-9])([A-Za-z])', '\1 \2', 'g') AS text
FROM cur
