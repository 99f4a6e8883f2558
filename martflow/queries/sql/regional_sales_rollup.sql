-- uses: silver
SELECT ['city', 'state', 'total'][grouping(customer_state) + grouping(customer_city) + 1] AS level,
    customer_state, customer_city, round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS total_buyers,
    ((round(sum(amount), 2) * 200)::HUGEINT + total_orders) // nullif(2 * total_orders, 0) / 100 AS avg_order_value
FROM buyer_lines
GROUP BY ROLLUP (customer_state, customer_city)
HAVING count(*) > 0
