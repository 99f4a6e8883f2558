-- uses: silver
WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_unique_id) AS first_date,
        strftime(first_date, '%Y-%m') AS cohort_month
    FROM purchases
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', first_date, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS total_orders,
    active_buyers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
