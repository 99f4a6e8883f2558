-- uses: silver
WITH monthly AS (
    SELECT product_category_name AS category, order_month, year(order_date) * 12 + month(order_date) AS month_no,
        round(sum(amount), 2) AS revenue
    FROM product_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.category AS product_category_name, m.order_month, m.revenue::DOUBLE AS total_revenue,
    m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.order_month), 0) AS month_share,
    (m.revenue - a.revenue) / nullif(a.revenue, 0) AS growth_on_month,
    (m.revenue - b.revenue) / nullif(b.revenue, 0) AS growth_on_year
FROM monthly m
LEFT JOIN monthly a ON a.category IS NOT DISTINCT FROM m.category AND a.month_no = m.month_no - 1
LEFT JOIN monthly b ON b.category IS NOT DISTINCT FROM m.category AND b.month_no = m.month_no - 12
