-- uses: silver, marts
SELECT product_category_name, product_id, total_revenue, revenue_rank_in_category,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY product_category_name), 0) AS category_share
FROM product_mart
QUALIFY revenue_rank_in_category <= 5
