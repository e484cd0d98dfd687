-- Distinct order versions per treasury and fiscal year, those exported more than 60 days after the
-- order date, and their share.
WITH versions AS (
    SELECT DISTINCT order_id, exported_at, fecha, n_tesoreria, ejercicio FROM payment_orders
    WHERE exported_at IS NOT NULL AND fecha IS NOT NULL
)
SELECT n_tesoreria, ejercicio, count(*) AS n_versions,
       count(*) FILTER (WHERE exported_at > fecha + INTERVAL 60 DAY) AS n_late,
       count(*) FILTER (WHERE exported_at > fecha + INTERVAL 60 DAY) / count(*) AS late_share
FROM versions
GROUP BY n_tesoreria, ejercicio
