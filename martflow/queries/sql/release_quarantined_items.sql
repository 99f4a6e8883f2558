-- uses: silver
WITH repaired AS (
    SELECT *, try_cast(regexp_replace(regexp_replace(price, '^\$', ''), ',([0-9]{2})$', '.\1') AS DOUBLE) AS mended,
        coalesce(order_item_id IS NOT NULL AND product_id IS NOT NULL AND mended >= 0, false) AS passes
    FROM priced_items
)
SELECT order_id, order_item_id, product_id, if(passes, mended, NULL) AS price,
    if(passes, NULL, repaired.price) AS raw_price, freight_value, coupon_code, landed_on,
    CASE
        WHEN NOT passes THEN 'quarantined'
        WHEN is_valid OR landed_on >= '2024-07-01' THEN 'accepted'
        ELSE 'released'
    END AS outcome
FROM repaired
