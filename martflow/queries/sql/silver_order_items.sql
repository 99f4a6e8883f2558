-- uses: silver
SELECT * EXCLUDE (amount, freight) REPLACE (price::DOUBLE AS price) FROM good_items
