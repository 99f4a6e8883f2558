-- uses: silver
WITH sold AS (SELECT order_date AS day, round(sum(amount), 2) AS revenue FROM lines GROUP BY ALL),
calendar AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM sold
)
SELECT order_date,
    coalesce(sum(revenue) FILTER (day = order_date), 0)::DOUBLE AS total_revenue,
    coalesce(sum(revenue) FILTER (day > order_date - 7), 0)::DOUBLE / 7 AS avg_7_days,
    coalesce(sum(revenue) FILTER (day > order_date - 28), 0)::DOUBLE / 28 AS avg_28_days,
    coalesce(sum(revenue) FILTER (year(day) = year(order_date)), 0)::DOUBLE AS year_to_date,
    coalesce(sum(revenue) FILTER (day = order_date - 364), 0)::DOUBLE AS revenue_364_days_ago
FROM calendar LEFT JOIN sold ON day <= order_date
GROUP BY order_date
