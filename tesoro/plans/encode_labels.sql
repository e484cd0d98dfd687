-- Class codes by first appearance in order-id order.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1), f AS (
  SELECT class, min(order_id) AS first_order_id, count(*) AS n_orders FROM cur WHERE class IS NOT NULL GROUP BY class)
SELECT class, (row_number() OVER (ORDER BY first_order_id, class) - 1)::INTEGER AS target, first_order_id, n_orders FROM f
