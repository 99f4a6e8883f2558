-- uses: silver
WITH catalogue AS (
    SELECT product_id, first(product_category_name ORDER BY landed_on DESC, product_category_name) AS category,
        true AS listed
    FROM good_products
    GROUP BY product_id
)
SELECT listed IS NOT NULL AS product_known, category AS product_category_name, count(*) AS total_units,
    round(sum(amount), 2)::DOUBLE AS total_revenue, max(landed_on) AS last_landed_on
FROM good_items LEFT JOIN catalogue USING (product_id)
GROUP BY ALL
