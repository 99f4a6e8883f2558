SELECT *, min(landed_on) OVER (PARTITION BY order_id) AS first_landed_on
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_on DESC, customer_id, order_status, order_purchase_timestamp, order_note, sales_channel
) = 1
