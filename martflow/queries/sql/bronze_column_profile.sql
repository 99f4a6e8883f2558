WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, value
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_on))))
    UNION ALL
    SELECT 'raw_order_items', column_name, value
    FROM raw_order_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_on))))
    UNION ALL
    SELECT 'raw_products', column_name, value
    FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_on))))
    UNION ALL
    SELECT 'raw_customers', column_name, value
    FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_on))))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM cells),
listed AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_order_items', 'raw_products', 'raw_customers')
        AND column_name <> 'landed_on'
)
SELECT table_name, column_name, count(frequency) AS row_count, count(frequency) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (regexp_matches(value, '^[ \t]|[ \t]$')) AS padded_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_count
FROM listed LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
