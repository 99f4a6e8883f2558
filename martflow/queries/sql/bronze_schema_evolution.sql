-- uses: landing
SELECT * EXCLUDE (landed_on, file_id), if(landed_on < '2024-01-01', 1, 2) AS run_no FROM raw_orders
