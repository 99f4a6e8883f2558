-- uses: silver
SELECT order_month, year(order_date)::INT AS order_year,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    round(sum(freight), 2)::DOUBLE AS total_freight,
    round(sum(gross), 2)::DOUBLE AS gross_revenue,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items_sold,
    ((round(sum(amount), 2) * 200)::HUGEINT + total_orders) // (2 * total_orders) / 100 AS avg_order_value
FROM lines
GROUP BY order_month, order_year
