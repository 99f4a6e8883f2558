-- uses: silver
WITH buyers AS (
    SELECT customer_unique_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS total_orders, round(sum(amount), 2)::DOUBLE AS total_revenue
    FROM buyer_lines
    WHERE order_date < '2025-01-01'
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
