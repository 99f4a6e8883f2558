-- uses: silver
WITH counts AS (
    SELECT customer_unique_id, count(*) FILTER (order_date < '2024-01-01') AS earlier, count(*) AS total
    FROM purchases
    WHERE order_date < '2025-01-01'
    GROUP BY ALL
),
moves AS (
    SELECT ['None', 'One-Time', 'Occasional', 'Occasional', 'Loyal'] AS segments,
        segments[least(earlier, 4) + 1] AS segment_before, segments[least(total, 4) + 1] AS segment_after,
        total - earlier AS added
    FROM counts
)
SELECT segment_before, segment_after, count(*) AS buyers, sum(added)::BIGINT AS orders_in_year,
    count(*) / sum(count(*)) OVER (PARTITION BY segment_before) AS share_of_before
FROM moves
GROUP BY segment_before, segment_after
