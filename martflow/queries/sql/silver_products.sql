-- uses: silver
SELECT * FROM good_products
