mart_totals AS (
    WITH stored AS (
        SELECT 'gold_sales_summary' AS mart, total_revenue, total_orders FROM sales_mart
        UNION ALL SELECT 'gold_product_performance', total_revenue, total_orders FROM product_mart
        UNION ALL SELECT 'gold_repeat_customers', total_revenue, total_orders FROM customer_mart
    )
    SELECT mart, count(total_orders) AS row_count,
        coalesce(sum(total_revenue::DECIMAL(28, 2)), 0)::DOUBLE AS revenue,
        coalesce(sum(total_orders), 0)::BIGINT AS order_count
    FROM (SELECT unnest(['gold_sales_summary', 'gold_product_performance', 'gold_repeat_customers']) AS mart)
    LEFT JOIN stored USING (mart)
    GROUP BY mart
)
