-- Characters outside ASCII letters, digits and Spanish accented letters become spaces.
WITH cur AS (SELECT * FROM payment_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
SELECT order_id, regexp_replace(descripcion, '[^A-Za-z0-9áéíóúñÁÉÍÓÚÑ]', ' ', 'g') AS text FROM cur
