-- uses: silver
WITH RECURSIVE census AS (SELECT count(DISTINCT order_id) AS total FROM baskets),
common AS (
    SELECT order_id, product_id FROM baskets, census
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, total / 1000)
),
held AS (
    SELECT order_id, [product_id] AS members FROM common
    UNION ALL
    SELECT order_id, members
    FROM (
        SELECT held.order_id, list_append(members, product_id) AS members
        FROM held JOIN common ON common.order_id = held.order_id AND product_id > members[-1]
    ), census
    QUALIFY count(*) OVER (PARTITION BY members) >= greatest(5, total / 1000)
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size, count(*) AS basket_count,
    count(*) / max(total) AS support
FROM held, census
WHERE len(members) > 1
GROUP BY members
