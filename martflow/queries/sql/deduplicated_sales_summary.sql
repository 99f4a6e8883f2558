-- uses: silver
WITH last_orders AS (
    SELECT * FROM timed_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY landed_on DESC, customer_id, order_status, order_purchase_timestamp, order_note, sales_channel
    ) = 1
),
last_items AS (
    SELECT * FROM priced_items
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY landed_on DESC, product_id, price, freight_value, coupon_code
    ) = 1
)
SELECT order_date, round(sum(amount), 2)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items_sold,
    ((round(sum(amount), 2) * 200)::HUGEINT + total_orders) // (2 * total_orders) / 100 AS avg_order_value
FROM last_orders o JOIN last_items i USING (order_id)
WHERE o.is_valid AND i.is_valid
GROUP BY order_date
