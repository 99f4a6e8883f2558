-- uses: silver
WITH daily AS (
    SELECT order_id, landed_on, order_status AS to_status, bool_or(is_valid) AS in_silver
    FROM timed_orders
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT lag(to_status) OVER exports AS from_status, to_status, landed_on - lag(landed_on) OVER exports AS days,
        lag(in_silver) OVER exports AND NOT in_silver AS revokes_sale
    FROM daily
    WINDOW exports AS (PARTITION BY order_id ORDER BY landed_on, in_silver DESC, to_status)
)
SELECT from_status, to_status, days = 0 AS same_day, revokes_sale,
    count(*) AS changes, avg(days) AS mean_days, max(days)::INT AS max_days
FROM steps
WHERE from_status <> to_status
GROUP BY ALL
