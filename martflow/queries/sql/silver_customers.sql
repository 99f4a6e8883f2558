-- uses: silver
SELECT * FROM good_customers
