-- uses: silver
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_unique_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_unique_id, order_date FROM purchases WHERE order_date < '2025-01-01')
)
SELECT customer_unique_id, count(*) AS purchase_days,
    (first(gap ORDER BY order_date) FILTER (gap IS NOT NULL))::INT AS first_gap_days,
    median(gap)::DOUBLE AS median_gap_days, max(gap)::INT AS max_gap_days,
    (DATE '2025-01-01' - max(order_date))::INT AS days_since_last,
    days_since_last > 2 * median_gap_days AS overdue
FROM gaps
GROUP BY customer_unique_id
HAVING count(*) > 1
