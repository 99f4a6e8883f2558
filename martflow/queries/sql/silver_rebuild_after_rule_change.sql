SELECT order_id, customer_id, order_status, order_purchase_timestamp, landed_on,
    order_status IN ('processing', 'approved') AS newly_admitted
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND order_status IN ('delivered', 'shipped', 'processing', 'approved')
