-- uses: landing
WITH delivered AS (
    SELECT *, 1 + (landed_on >= '2024-01-01')::INT + (landed_on >= '2024-12-01')::INT AS delivery
    FROM landing_files
    WHERE entity IN ('orders', 'order_items', 'products', 'customers')
),
counts AS (
    SELECT file_id, count(*) AS records, sum(list_count(map_values(field))) AS filled FROM landed GROUP BY file_id
)
SELECT file_id, entity, landed_on,
    delivery + (row_number() OVER (PARTITION BY entity, delivery ORDER BY landed_on DESC, file_id DESC) = 1)::INT
        AS run_no,
    coalesce(records, 0) AS bronze_rows,
    coalesce(filled, 0)::BIGINT AS filled_fields
FROM delivered LEFT JOIN counts USING (file_id)
