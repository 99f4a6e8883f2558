SELECT * EXCLUDE (landed_on), min(landed_on) AS first_landed_on FROM raw_order_items GROUP BY ALL
