SELECT *
FROM (
    SELECT * REPLACE (
        try_cast(order_item_id AS DOUBLE) AS order_item_id,
        try_cast(price AS DOUBLE) AS price,
        try_cast(freight_value AS DOUBLE) AS freight_value
    )
    FROM raw_order_items
)
WHERE order_id IS NOT NULL AND freight_value >= 0 AND price > freight_value AND order_item_id <= 20
    AND (coupon_code IS NULL OR coupon_code NOT LIKE 'SAVE20%')
