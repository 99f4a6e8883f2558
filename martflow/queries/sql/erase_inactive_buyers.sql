-- uses: silver
WITH active AS (
    SELECT DISTINCT customer_unique_id
    FROM raw_customers
    WHERE customer_unique_id IS NOT NULL AND (
        landed_on >= '2024-01-01' OR customer_id IN (SELECT customer_id FROM raw_orders WHERE landed_on >= '2024-01-01')
    )
),
customers AS (
    SELECT *, customer_unique_id IS NOT NULL AND customer_unique_id NOT IN (FROM active) AS expired FROM raw_customers
),
closed AS (SELECT customer_id FROM customers GROUP BY customer_id HAVING bool_and(expired)),
orders AS (SELECT *, order_note IS NOT NULL AND customer_id IN (FROM closed) AS loses_note FROM timed_orders),
stored AS (
    SELECT 'bronze_customers' AS table_name, landed_on, expired, false AS loses_note FROM customers
    UNION ALL
    SELECT 'silver_customers', landed_on, expired, false
    FROM customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    UNION ALL SELECT 'bronze_orders', landed_on, false, loses_note FROM orders
    UNION ALL SELECT 'silver_orders', landed_on, false, loses_note FROM orders WHERE is_valid
)
SELECT table_name, landed_on, count(*) AS rows_before, count(*) FILTER (NOT expired) AS rows_after,
    count(*) FILTER (loses_note) AS notes_erased
FROM stored
GROUP BY ALL
