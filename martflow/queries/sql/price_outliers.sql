-- uses: silver
WITH medians AS (
    SELECT product_id, list_sort(list(amount)) AS prices,
        prices[(count(*) + 1) // 2] + prices[count(*) // 2 + 1] AS twice_median
    FROM good_items
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT order_id, order_item_id, product_id, price::DOUBLE AS price, twice_median::DOUBLE / 2 AS median_price,
    if(amount * 2 > twice_median * 5, 'high', 'low') AS direction
FROM good_items JOIN (SELECT product_id, twice_median FROM medians) USING (product_id)
WHERE amount * 2 > twice_median * 5 OR amount * 10 < twice_median
