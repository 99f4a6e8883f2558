-- uses: silver
SELECT order_month, sales_channel, count(DISTINCT order_id) AS total_orders,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    ((round(sum(amount), 2) * 200)::HUGEINT + total_orders) // (2 * total_orders) / 100 AS avg_order_value,
    count(DISTINCT order_id) FILTER (coupon_code IS NOT NULL) AS coupon_orders,
    sum(if(coupon_code IS NULL, 0, amount))::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS coupon_revenue_share
FROM lines
GROUP BY order_month, sales_channel
