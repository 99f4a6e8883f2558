-- uses: landing
SELECT file_id, entity, coalesce(len(header), 0)::INT AS header_fields,
    len(lines[2:]) AS records,
    len([1 FOR fields IN lines[2:] IF len(fields) < len(header)]) AS short_records,
    len([1 FOR fields IN lines[2:] IF len(fields) > len(header)]) AS long_records,
    coalesce(array_to_string(list_sort([
        name FOR name IN CASE entity
            WHEN 'orders' THEN ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp']
            WHEN 'order_items' THEN ['order_id', 'order_item_id', 'product_id', 'price', 'freight_value']
            WHEN 'products' THEN ['product_id', 'product_category_name']
            WHEN 'customers' THEN ['customer_id', 'customer_unique_id', 'customer_city', 'customer_state']
        END
        IF NOT list_contains(coalesce(header, []), name)
    ]), ','), '') AS missing_columns,
    CASE WHEN len(lines) > 1 THEN
        nullif(first(file_id) OVER (PARTITION BY entity, content ORDER BY landed_on, file_id), file_id)
    END AS duplicate_of
FROM split_files
