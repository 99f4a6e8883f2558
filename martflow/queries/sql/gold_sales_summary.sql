-- uses: silver, marts
SELECT * FROM sales_mart
