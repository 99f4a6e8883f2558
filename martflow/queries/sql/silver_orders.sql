-- uses: silver
SELECT * EXCLUDE (purchased_at, order_date, order_month) FROM good_orders
