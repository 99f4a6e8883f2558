-- uses: silver
SELECT product_category_name, count(DISTINCT product_id) AS products_sold, count(*) AS total_units_sold,
    count(DISTINCT order_id) AS total_orders,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    round(sum(freight), 2)::DOUBLE AS total_freight_revenue,
    round(sum(gross), 2)::DOUBLE AS gross_revenue,
    (floor(sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_unit_price
FROM product_lines
GROUP BY product_category_name
