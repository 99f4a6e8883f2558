-- uses: silver
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_date, is_valid AS passes_silver
FROM timed_orders
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL
