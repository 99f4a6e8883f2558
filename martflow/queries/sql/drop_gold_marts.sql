-- uses: silver, verdicts
SELECT 'silver_' || entity AS table_name, true AS existed_before, true AS exists_after,
    count(*) FILTER (is_valid) AS rows_after
FROM entities LEFT JOIN verdicts USING (entity)
GROUP BY entity
UNION ALL
SELECT unnest(['gold_sales_summary', 'gold_product_performance', 'gold_repeat_customers']), true, false, NULL
