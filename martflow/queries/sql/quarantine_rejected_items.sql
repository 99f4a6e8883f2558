-- uses: silver
SELECT * EXCLUDE (amount, freight, is_valid),
    CASE WHEN order_item_id IS NULL THEN 'order_item_id' WHEN product_id IS NULL THEN 'product_id' ELSE 'price' END
        AS failed_rule,
    CASE
        WHEN order_item_id IS NULL OR product_id IS NULL OR price IS NULL THEN 'missing'
        WHEN amount IS NULL THEN 'unreadable'
        ELSE 'negative'
    END AS reason,
    (order_item_id IS NULL)::INT + (product_id IS NULL)::INT + coalesce(amount < 0, true)::INT AS failed_rules
FROM priced_items
WHERE NOT is_valid
