-- uses: silver
SELECT order_date, hour(purchased_at)::INT AS order_hour, sales_channel, count(*) AS order_rows,
    count(DISTINCT order_id) AS total_orders
FROM good_orders
WHERE landed_on - order_date <= 7
GROUP BY ALL
