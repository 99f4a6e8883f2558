-- uses: silver
WITH checked AS (
    SELECT 'orders' AS entity, landed_on,
        ['order_id', 'customer_id', 'order_purchase_timestamp', 'order_status'] AS rules,
        [
            order_id IS NULL, customer_id IS NULL, order_purchase_timestamp IS NULL,
            coalesce(order_status NOT IN ('delivered', 'shipped', 'invoiced'), true)
        ] AS fails
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', landed_on, ['order_item_id', 'product_id', 'price'],
        [order_item_id IS NULL, product_id IS NULL, coalesce(amount < 0, true)]
    FROM priced_items
    UNION ALL
    SELECT 'products', landed_on, ['product_id'], [product_id IS NULL] FROM raw_products
    UNION ALL
    SELECT 'customers', landed_on, ['customer_id', 'customer_unique_id'],
        [customer_id IS NULL, customer_unique_id IS NULL]
    FROM raw_customers
)
SELECT entity, rules[n] AS rule_column, strftime(landed_on, '%Y-%m') AS landed_month, count(*) AS rows_checked,
    count(*) FILTER (fails[n]) AS rows_failed,
    count(*) FILTER (list_position(fails, true) = n) AS rows_failed_first,
    rows_failed / rows_checked AS fail_rate
FROM (SELECT *, generate_subscripts(rules, 1) AS n FROM checked)
GROUP BY entity, rule_column, landed_month
