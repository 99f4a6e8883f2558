-- uses: silver
WITH orphans AS (
    SELECT 'item_without_order' AS check_name, order_id AS key_value,
        order_id IN (SELECT order_id FROM raw_orders) AS arrived
    FROM good_items ANTI JOIN good_orders USING (order_id)
    UNION ALL
    SELECT 'item_without_product', product_id, product_id IN (SELECT product_id FROM raw_products)
    FROM good_items ANTI JOIN good_products USING (product_id)
    UNION ALL
    SELECT 'order_without_customer', customer_id, customer_id IN (SELECT customer_id FROM raw_customers)
    FROM good_orders ANTI JOIN good_customers USING (customer_id)
    UNION ALL
    SELECT 'order_without_items', order_id, order_id IN (SELECT order_id FROM raw_order_items)
    FROM good_orders ANTI JOIN good_items USING (order_id)
)
SELECT check_name, key_value, count(*) AS row_count, coalesce(bool_or(arrived), false) AS rejected_upstream
FROM orphans
GROUP BY ALL
