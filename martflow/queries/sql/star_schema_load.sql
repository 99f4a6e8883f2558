-- uses: silver
WITH mentions AS (
    SELECT 'product' AS dimension, product_id AS member_id, product_category_name AS label, landed_on, true AS is_export
    FROM good_products
    UNION ALL SELECT 'customer', customer_id, customer_unique_id, landed_on, true FROM good_customers
    UNION ALL BY NAME
    SELECT unnest(['product', 'customer']) AS dimension, unnest([product_id, customer_id]) AS member_id,
        reportable_on AS landed_on, false AS is_export, amount
    FROM lines
)
SELECT dimension, member_id,
    -- Keys are handed out run by run, in the order of the ids.
    row_number() OVER (PARTITION BY dimension ORDER BY min(run), member_id) AS member_key,
    first(label ORDER BY landed_on DESC, label NULLS LAST) FILTER (is_export) AS label,
    min(run) AS added_run,
    min(run) FILTER (is_export) AS described_run,
    count(amount) AS fact_rows,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS revenue
FROM (SELECT *, if(landed_on < '2024-01-01', 1, 2) AS run FROM mentions)
GROUP BY dimension, member_id
