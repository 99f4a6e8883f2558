-- uses: silver
WITH daily AS (
    SELECT *, (customer_unique_id, customer_city, customer_state) AS profile
    FROM good_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, landed_on ORDER BY customer_unique_id, customer_city, customer_state
    ) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY landed_on)
)
SELECT customer_id, (row_number() OVER account)::INT AS version_no,
    customer_unique_id, customer_city, customer_state,
    landed_on AS valid_from, lead(landed_on) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW account AS (PARTITION BY customer_id ORDER BY landed_on)
