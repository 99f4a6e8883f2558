-- uses: silver
SELECT order_month, count(*) AS line_count,
    list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS median_delay_days,
    list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay_days,
    max(delay) AS max_delay_days, count(*) FILTER (delay > 7) AS late_lines,
    round(sum(if(delay > 7, amount, 0)), 2)::DOUBLE AS late_revenue
FROM (SELECT *, (reportable_on - order_date)::INT AS delay FROM lines WHERE order_date IS NOT NULL)
GROUP BY order_month
