-- uses: silver
WITH categories AS (
    SELECT product_id, order_date, product_category_name
    FROM (SELECT DISTINCT product_id, order_date FROM lines WHERE order_date IS NOT NULL)
    JOIN good_products USING (product_id)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, order_date
        ORDER BY landed_on > order_date, abs(landed_on - order_date), product_category_name
    ) = 1
)
SELECT order_month, product_category_name, count(*) AS total_units_sold, count(DISTINCT order_id) AS total_orders,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM lines JOIN categories USING (product_id, order_date)
GROUP BY ALL
