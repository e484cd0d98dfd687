-- Whitespace runs collapsed into one space, ends trimmed.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
SELECT order_id, trim(regexp_replace(descripcion, '\s+', ' ', 'g')) AS text FROM cur
