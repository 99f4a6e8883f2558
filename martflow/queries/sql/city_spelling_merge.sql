-- uses: silver
WITH spellings AS (
    SELECT customer_state, customer_city, trim(lower(strip_accents(customer_city)), ' ') AS city_key,
        count(*) AS row_count
    FROM good_customers
    WHERE customer_city IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state, customer_city, city_key,
    first(customer_city) OVER (PARTITION BY customer_state, city_key ORDER BY row_count DESC, customer_city)
        AS standard_city,
    row_count, count(*) OVER (PARTITION BY customer_state, city_key) AS group_spellings
FROM spellings
