-- Current orders per class label and their share.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
SELECT class, count(*) AS n, count(*) / (SELECT count(*) FROM cur) AS share
FROM cur GROUP BY class
