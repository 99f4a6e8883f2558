WITH keyed AS (
    SELECT 'orders' AS entity, order_id AS key_value, NULL::VARCHAR AS key_line, landed_on,
        [customer_id, order_status, order_purchase_timestamp, order_note, sales_channel] AS version
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', order_id, order_item_id, landed_on, [product_id, price, freight_value, coupon_code]
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    UNION ALL
    SELECT 'products', product_id, NULL, landed_on, [product_category_name, product_title, product_weight_g]
    FROM raw_products
    UNION ALL
    SELECT 'customers', customer_id, NULL, landed_on, [customer_unique_id, customer_city, customer_state]
    FROM raw_customers
)
SELECT entity, key_value, key_line, count(*) AS row_count, count(DISTINCT version) AS version_count,
    version_count > 1 AS conflicting, min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY entity, key_value, key_line
HAVING count(*) > 1
