-- uses: silver
WITH held AS (SELECT product_id, count(*) AS baskets FROM baskets GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
    HAVING together >= 2
)
SELECT pairs.product_id, partner_id,
    (row_number() OVER (PARTITION BY pairs.product_id ORDER BY together DESC, partner_id))::INT AS partner_rank,
    together, together / own.baskets AS confidence,
    confidence / (theirs.baskets / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs
JOIN held own ON own.product_id = pairs.product_id
JOIN held theirs ON theirs.product_id = partner_id
QUALIFY partner_rank <= 5
