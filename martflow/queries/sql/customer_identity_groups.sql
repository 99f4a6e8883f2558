-- uses: silver
WITH RECURSIVE listed AS (
    SELECT DISTINCT customer_id, trim(customer_unique_id, ' ') AS buyer FROM good_customers WHERE buyer <> ''
),
links AS (
    SELECT buyer AS one, min(buyer) OVER (PARTITION BY customer_id) AS other FROM listed
    UNION
    SELECT min(buyer) OVER (PARTITION BY customer_id), buyer FROM listed
),
reached AS (
    -- Only an id without a smaller neighbour can be its group's first.
    SELECT one AS origin, one AS buyer FROM links GROUP BY one HAVING min(other) >= one
    UNION
    SELECT origin, other FROM reached JOIN links ON one = buyer
),
members AS (SELECT buyer, min(origin) AS group_id FROM reached GROUP BY buyer),
sizes AS (
    SELECT group_id, count(DISTINCT buyer) AS group_buyers, count(DISTINCT customer_id) AS group_accounts
    FROM members JOIN listed USING (buyer)
    GROUP BY group_id
)
SELECT buyer AS customer_unique_id, group_id, group_buyers, group_accounts FROM members JOIN sizes USING (group_id)
