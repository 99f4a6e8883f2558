-- uses: silver
WITH ordered AS (
    SELECT product_id, revenue, row_number() OVER best_first AS position,
        sum(revenue) OVER best_first AS running, sum(revenue) OVER () AS whole
    FROM (SELECT product_id, round(sum(amount), 2) AS revenue FROM lines GROUP BY ALL)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue::DOUBLE AS total_revenue, position, running / nullif(whole, 0) AS cumulative_share,
    CASE
        WHEN (running - revenue) * 100 < whole * 80 THEN 'A'
        WHEN (running - revenue) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ordered
