-- uses: silver
SELECT order_id, order_item_id, order_date, order_month, product_id, product_category_name,
    customer_unique_id, customer_city, customer_state,
    amount::DOUBLE AS price, freight::DOUBLE AS freight_value, amount::DOUBLE + freight::DOUBLE AS gross_value
FROM buyer_lines JOIN good_products USING (product_id)
