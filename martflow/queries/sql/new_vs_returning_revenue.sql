-- uses: silver
WITH bought AS (
    SELECT customer_unique_id, order_id, min(purchased_at) AS bought_at, sum(amount) AS revenue
    FROM buyer_lines
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY bought_at, order_id) AS n FROM bought
)
SELECT strftime(bought_at, '%Y-%m') AS order_month, if(n = 1, 'new', 'returning') AS order_kind,
    count(*) AS total_orders, count(DISTINCT customer_unique_id) AS total_buyers,
    round(sum(revenue), 2)::DOUBLE AS total_revenue,
    ((round(sum(revenue), 2) * 200)::HUGEINT + total_orders) // (2 * total_orders) / 100 AS avg_order_value
FROM numbered
GROUP BY order_month, order_kind
