-- uses: silver
WITH arrivals AS (
    SELECT customer_unique_id, order_id, min(o.landed_on) AS arrived_on, max(order_date) AS order_date
    FROM good_orders o JOIN good_customers USING (customer_id)
    GROUP BY ALL
)
SELECT customer_unique_id, count(*) AS total_orders,
    CASE WHEN total_orders = 1 THEN 'One-Time' WHEN total_orders <= 3 THEN 'Occasional' ELSE 'Loyal' END
        AS customer_segment,
    list_sort(list(arrived_on))[2] AS repeat_on, list_sort(list(arrived_on))[4] AS loyal_on,
    max(order_date) AS last_order_date
FROM arrivals
GROUP BY customer_unique_id
