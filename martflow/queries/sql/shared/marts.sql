sales_mart AS (
    SELECT order_date, order_month, year(order_date)::INT AS order_year,
        round(sum(amount), 2)::DOUBLE AS total_revenue,
        round(sum(freight), 2)::DOUBLE AS total_freight,
        round(sum(gross), 2)::DOUBLE AS gross_revenue,
        count(DISTINCT order_id) AS total_orders,
        count(*) AS total_items_sold,
        ((round(sum(amount), 2) * 200)::HUGEINT + total_orders) // (2 * total_orders) / 100 AS avg_order_value
    FROM lines
    GROUP BY order_date, order_month
),
product_mart AS (
    SELECT product_id, product_category_name, count(*) AS total_units_sold,
        count(DISTINCT order_id) AS total_orders,
        round(sum(amount), 2)::DOUBLE AS total_revenue,
        round(sum(freight), 2)::DOUBLE AS total_freight_revenue,
        round(sum(gross), 2)::DOUBLE AS gross_revenue,
        (floor(sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_unit_price,
        (rank() OVER (PARTITION BY product_category_name ORDER BY total_revenue DESC))::INT
            AS revenue_rank_in_category,
        (rank() OVER (ORDER BY total_revenue DESC))::INT AS overall_revenue_rank
    FROM product_lines
    GROUP BY product_id, product_category_name
),
buyer_orders AS (
    SELECT customer_unique_id, customer_city, customer_state, order_id, order_purchase_timestamp, order_date,
        round(sum(amount), 2) AS revenue, round(sum(freight), 2) AS freight, round(sum(gross), 2) AS gross
    FROM buyer_lines
    GROUP BY ALL
),
customer_mart AS (
    SELECT customer_unique_id, customer_city, customer_state, count(DISTINCT order_id) AS total_orders,
        sum(revenue)::DOUBLE AS total_revenue,
        sum(gross)::DOUBLE AS total_gross_value,
        ((sum(revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
        sign(sum(gross)) * (((abs(sum(gross)) * 200)::HUGEINT + count(gross)) // nullif(2 * count(gross), 0)) / 100
            AS avg_gross_order_value,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        total_orders > 1 AS is_repeat_customer,
        CASE WHEN total_orders = 1 THEN 'One-Time' WHEN total_orders <= 3 THEN 'Occasional' ELSE 'Loyal' END
            AS customer_segment,
        (last_order_date - first_order_date)::INT AS customer_lifespan_days
    FROM buyer_orders
    GROUP BY customer_unique_id, customer_city, customer_state
)
