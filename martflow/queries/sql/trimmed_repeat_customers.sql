-- uses: silver
WITH trimmed AS (SELECT *, trim(customer_unique_id, ' ') AS buyer FROM buyer_lines),
spellings AS (
    SELECT (buyer, customer_city, customer_state) AS key, count(DISTINCT customer_unique_id) AS id_spellings
    FROM trimmed
    GROUP BY ALL
),
per_order AS (
    SELECT buyer, customer_city, customer_state, order_id, order_purchase_timestamp, round(sum(amount), 2) AS revenue
    FROM trimmed
    GROUP BY ALL
)
SELECT buyer AS customer_unique_id, customer_city, customer_state, id_spellings,
    count(DISTINCT order_id) AS total_orders, sum(revenue)::DOUBLE AS total_revenue,
    CASE WHEN total_orders = 1 THEN 'One-Time' WHEN total_orders <= 3 THEN 'Occasional' ELSE 'Loyal' END
        AS customer_segment
FROM per_order JOIN spellings ON key IS NOT DISTINCT FROM (buyer, customer_city, customer_state)
GROUP BY buyer, customer_city, customer_state, id_spellings
