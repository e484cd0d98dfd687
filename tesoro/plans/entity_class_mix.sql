-- Class counts and shares among labelled current orders per spending entity and fiscal year.
WITH cur AS (
    SELECT * FROM (
        SELECT n_entidad, ejercicio, class,
               row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS r
        FROM payment_orders
    ) WHERE r = 1
), counts AS (
    SELECT n_entidad, ejercicio, class, count(*) AS n_orders FROM cur
    WHERE class IS NOT NULL GROUP BY n_entidad, ejercicio, class
)
SELECT n_entidad, ejercicio, class, n_orders,
       n_orders / sum(n_orders) OVER (PARTITION BY n_entidad, ejercicio) AS share
FROM counts
