-- uses: silver
WITH totals AS (
    SELECT product_id,
        count(*) FILTER (year(order_date) = 2023) AS units_before,
        count(*) FILTER (year(order_date) = 2024) AS units_after,
        (round(sum(if(year(order_date) = 2023, amount, 0)), 2) * 100)::HUGEINT AS cents_before,
        (round(sum(if(year(order_date) = 2024, amount, 0)), 2) * 100)::HUGEINT AS cents_after,
        units_before > 0 AND units_after > 0 AS in_both,
        sign(units_after - units_before) * (
            (2 * abs(units_after - units_before) * cents_before + units_before) // nullif(2 * units_before, 0)
        ) AS volume
    FROM lines
    WHERE year(order_date) IN (2023, 2024)
    GROUP BY product_id
)
SELECT product_id, units_before, units_after, cents_before / 100 AS revenue_before, cents_after / 100 AS revenue_after,
    if(in_both, volume, 0) / 100 AS volume_effect,
    if(in_both, cents_after - cents_before - volume, 0) / 100 AS price_effect,
    if(in_both, 0, cents_after - cents_before) / 100 AS assortment_effect
FROM totals
