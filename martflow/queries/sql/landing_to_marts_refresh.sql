-- uses: landing, silver, marts
SELECT * FROM sales_mart
