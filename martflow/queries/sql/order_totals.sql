-- uses: silver, marts
SELECT customer_unique_id, customer_city, customer_state, order_id, order_purchase_timestamp,
    revenue::DOUBLE AS order_revenue, freight::DOUBLE AS order_freight, gross::DOUBLE AS order_gross_value
FROM buyer_orders
