-- Train and test sizes per class.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1), h AS (SELECT class, ('0x' || substr(md5('12345:' || order_id::VARCHAR), 1, 8))::BIGINT AS h FROM cur)
SELECT class, CASE WHEN h % 100 < 20 THEN 'test' ELSE 'train' END AS split, count(*) AS n FROM h GROUP BY ALL
