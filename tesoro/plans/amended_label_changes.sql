-- Orders whose labelled versions carry more than one class: first and last class by export time
-- (ties by class name), distinct classes and distinct labelled export times.
WITH labelled AS (
    SELECT DISTINCT order_id, exported_at, class FROM payment_orders WHERE class IS NOT NULL
), ranked AS (
    SELECT order_id, exported_at, class,
           row_number() OVER (PARTITION BY order_id ORDER BY exported_at, class) AS from_first,
           row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, class DESC) AS from_last
    FROM labelled
)
SELECT order_id,
       max(CASE WHEN from_first = 1 THEN class END) AS first_class,
       max(CASE WHEN from_last = 1 THEN class END) AS last_class,
       count(DISTINCT class) AS n_classes,
       count(DISTINCT exported_at) AS n_labelled_versions
FROM ranked
GROUP BY order_id
HAVING count(DISTINCT class) > 1
