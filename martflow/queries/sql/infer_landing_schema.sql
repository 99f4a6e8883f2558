-- uses: landing
WITH headed AS (SELECT *, count(*) OVER (PARTITION BY entity) AS files FROM split_files WHERE header IS NOT NULL)
SELECT entity, column_name, 'string' AS data_type, count(*) AS file_count,
    min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on, count(*) = max(files) AS in_every_file
FROM (SELECT entity, landed_on, files, unnest(list_distinct(header)) AS column_name FROM headed)
WHERE column_name <> ''
GROUP BY entity, column_name
