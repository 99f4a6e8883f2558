-- uses: silver
WITH counted AS (
    SELECT order_month, amount,
        (SELECT count(*) FROM good_products g WHERE g.product_id = l.product_id) AS p,
        (SELECT count(*) FROM good_customers g WHERE g.customer_id = l.customer_id) AS c
    FROM lines l
)
SELECT order_month, round(sum(amount), 2)::DOUBLE AS sales_revenue,
    round(sum(amount * p), 2)::DOUBLE AS product_revenue,
    round(sum(if(p = 0, amount, 0)), 2)::DOUBLE AS lost_to_products,
    round(sum(if(p > 1, amount * (p - 1), 0)), 2)::DOUBLE AS added_by_products,
    round(sum(amount * c), 2)::DOUBLE AS customer_revenue,
    round(sum(if(c = 0, amount, 0)), 2)::DOUBLE AS lost_to_customers,
    round(sum(if(c > 1, amount * (c - 1), 0)), 2)::DOUBLE AS added_by_customers
FROM counted
GROUP BY order_month
