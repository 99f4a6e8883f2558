-- uses: landing
SELECT entity,
    coalesce(array_to_string(
        [name || '=' || field[name] FOR name IN list_sort(map_keys(field)) IF field[name] IS NOT NULL], '|'
    ), '') AS record,
    true AS stamped
FROM landed
WHERE entity IN ('orders', 'order_items', 'products', 'customers')
