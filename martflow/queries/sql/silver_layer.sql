-- uses: silver, verdicts
SELECT entity, landed_on, count(*) AS bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (NOT is_valid) AS dropped_rows
FROM verdicts
GROUP BY ALL
