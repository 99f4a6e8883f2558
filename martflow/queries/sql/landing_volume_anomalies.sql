-- uses: silver, verdicts
WITH calendar AS (
    SELECT entity, min(landed_on) AS first_day,
        unnest(generate_series(min(landed_on), max(landed_on), INTERVAL 1 DAY))::DATE AS landed_on
    FROM verdicts
    GROUP BY entity
),
daily AS (
    SELECT entity, first_day, landed_on, count(is_valid) AS row_count
    FROM calendar LEFT JOIN verdicts USING (entity, landed_on)
    GROUP BY ALL
)
SELECT d.entity, d.landed_on, d.row_count, median(e.row_count)::DOUBLE AS usual_rows,
    if(d.row_count > usual_rows, 'spike', 'drop') AS anomaly
FROM daily d JOIN daily e ON e.entity = d.entity AND d.landed_on - e.landed_on IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE d.landed_on >= d.first_day + 56
GROUP BY d.entity, d.landed_on, d.row_count
HAVING usual_rows > 0 AND (d.row_count > 2 * usual_rows OR d.row_count < usual_rows / 2)
