-- uses: silver, marts, mart_totals
SELECT * FROM mart_totals
