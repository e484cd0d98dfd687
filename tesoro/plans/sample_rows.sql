-- The 1000 current orders with the smallest seeded hash (seed 42).
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1), h AS (SELECT order_id, descripcion, class, ('0x' || substr(md5('42:' || order_id::VARCHAR), 1, 8))::BIGINT AS h FROM cur)
SELECT order_id, descripcion, class, h FROM h ORDER BY h, order_id LIMIT 1000
