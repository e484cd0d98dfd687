-- Labelled orders with a description that is not the text 'nan'.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
SELECT order_id, class, descripcion FROM cur
WHERE class IS NOT NULL AND descripcion IS NOT NULL
  AND lower(regexp_replace(descripcion, '^\s+|\s+$', '', 'g')) <> 'nan'
