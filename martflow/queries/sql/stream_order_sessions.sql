-- uses: silver
WITH marked AS (
    SELECT customer_id, order_id, purchased_at,
        purchased_at > lag(purchased_at) OVER (PARTITION BY customer_id ORDER BY purchased_at) + INTERVAL 30 MINUTE
            AS opens
    FROM good_orders
    WHERE purchased_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY purchased_at) AS session_no
    FROM marked
)
SELECT customer_id, min(purchased_at) AS session_start, max(purchased_at) AS session_end,
    count(DISTINCT order_id) AS total_orders
FROM numbered
GROUP BY customer_id, session_no
HAVING total_orders > 1
