-- Payees (tax id) whose labelled current orders carry more than one class, with class counts and shares.
WITH cur AS (
    SELECT * FROM (
        SELECT cuit, class, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS r
        FROM payment_orders
    ) WHERE r = 1
), counts AS (
    SELECT cuit, class, count(*) AS n_orders FROM cur
    WHERE cuit IS NOT NULL AND class IS NOT NULL GROUP BY cuit, class
), totals AS (
    SELECT cuit, sum(n_orders) AS total, count(*) AS n_classes FROM counts GROUP BY cuit
)
SELECT cuit, class, n_orders, n_orders / total AS share
FROM counts JOIN totals USING (cuit)
WHERE n_classes > 1
