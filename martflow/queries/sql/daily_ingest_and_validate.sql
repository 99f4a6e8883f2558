-- uses: landing, silver, verdicts
WITH runs AS (
    SELECT *, CASE WHEN landed_on < '2024-01-01' THEN 1 WHEN landed_on < '2024-07-01' THEN 2 ELSE 3 END AS run
    FROM verdicts
)
SELECT run_no::INT AS run_no, entity,
    count(*) FILTER (run = run_no) AS bronze_added,
    count(*) FILTER (run = run_no AND is_valid) AS silver_added,
    count(*) FILTER (run <= run_no AND is_valid) AS silver_total
FROM (SELECT entity, unnest([1, 2, 3, 4]) AS run_no FROM entities) LEFT JOIN runs USING (entity)
GROUP BY ALL
