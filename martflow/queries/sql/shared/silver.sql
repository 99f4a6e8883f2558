split_times AS (
    SELECT *, regexp_extract(
        order_purchase_timestamp,
        '^(\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS piece
    FROM raw_orders
),
timed_orders AS (
    SELECT * EXCLUDE (piece), purchased_at::DATE AS order_date, strftime(purchased_at, '%Y-%m') AS order_month,
        coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
            AND order_status IN ('delivered', 'shipped', 'invoiced'), false) AS is_valid
    FROM (
        SELECT *, try_cast(piece.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(piece.sign || piece.hours AS INT) * 60 + try_cast(piece.sign || piece.minutes AS INT), 0
        )) AS purchased_at
        FROM split_times
    )
),
priced_items AS (
    SELECT *, try_cast(price AS DECIMAL(18, 6)) AS amount, try_cast(freight_value AS DECIMAL(18, 6)) AS freight,
        coalesce(order_item_id IS NOT NULL AND product_id IS NOT NULL AND amount >= 0, false) AS is_valid
    FROM raw_order_items
),
good_orders AS (SELECT * EXCLUDE (is_valid) FROM timed_orders WHERE is_valid),
good_items AS (SELECT * EXCLUDE (is_valid) FROM priced_items WHERE is_valid),
good_products AS (SELECT * FROM raw_products WHERE product_id IS NOT NULL),
good_customers AS (SELECT * FROM raw_customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
lines AS (
    SELECT order_id, customer_id, order_purchase_timestamp, purchased_at, order_date, order_month,
        sales_channel, order_item_id, product_id, coupon_code, amount, freight, amount + freight AS gross,
        o.landed_on AS order_landed_on, i.landed_on AS item_landed_on,
        greatest(o.landed_on, i.landed_on) AS reportable_on
    FROM good_orders o JOIN good_items i USING (order_id)
),
product_lines AS (SELECT l.*, product_category_name FROM lines l JOIN good_products USING (product_id)),
buyer_lines AS (
    SELECT l.*, customer_unique_id, customer_city, customer_state
    FROM lines l JOIN good_customers USING (customer_id)
),
purchases AS (
    SELECT customer_unique_id, order_id, min(order_date) AS order_date
    FROM good_orders JOIN good_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
baskets AS (SELECT DISTINCT order_id, product_id FROM lines)
