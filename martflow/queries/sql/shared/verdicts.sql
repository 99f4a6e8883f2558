verdicts AS (
    SELECT 'orders' AS entity, landed_on, is_valid FROM timed_orders
    UNION ALL SELECT 'order_items', landed_on, is_valid FROM priced_items
    UNION ALL SELECT 'products', landed_on, product_id IS NOT NULL FROM raw_products
    UNION ALL SELECT 'customers', landed_on, customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
        FROM raw_customers
),
entities AS (SELECT unnest(['orders', 'order_items', 'products', 'customers']) AS entity)
