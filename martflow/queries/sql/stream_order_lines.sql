-- uses: silver
SELECT order_id, order_item_id, customer_id, product_id, order_date, amount::DOUBLE AS price,
    reportable_on AS completed_on
FROM lines
WHERE abs(order_landed_on - item_landed_on) <= 30
