-- uses: landing
SELECT * EXCLUDE (landed_on, file_id) FROM raw_order_items
