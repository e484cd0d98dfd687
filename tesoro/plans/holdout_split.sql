-- Train or test by the seeded md5 hash of the order id (seed 12345).
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1), h AS (SELECT order_id, ('0x' || substr(md5('12345:' || order_id::VARCHAR), 1, 8))::BIGINT AS h FROM cur)
SELECT order_id, h, CASE WHEN h % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM h
