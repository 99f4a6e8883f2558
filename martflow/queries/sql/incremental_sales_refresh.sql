-- uses: silver, marts
SELECT m.order_date, total_revenue, total_orders, total_items_sold, avg_order_value,
    CASE WHEN changed_on < '2024-07-01' THEN 1 WHEN changed_on < '2024-12-01' THEN 2 ELSE 3 END AS last_changed_run
FROM sales_mart m
JOIN (SELECT order_date, max(reportable_on) AS changed_on FROM lines GROUP BY ALL) c
    ON m.order_date IS NOT DISTINCT FROM c.order_date
