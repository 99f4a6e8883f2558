split_files AS (
    -- Between quotes, that is in every second piece, a comma is masked so that it does not split the line.
    SELECT file_id, entity, landed_on, content,
        [
            [
                replace(field, chr(1), ',')
                FOR field IN string_split(array_to_string(
                    [if(n % 2 = 0, replace(piece, ',', chr(1)), piece) FOR piece, n IN string_split(line, '"')], ''
                ), ',')
            ]
            FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n')
            IF regexp_matches(line, '\S')
        ] AS lines,
        [lower(name) FOR name IN lines[1]] AS header
    FROM landing_files
),
records AS (SELECT file_id, entity, landed_on, header, unnest(lines[2:]) AS fields FROM split_files),
landed AS (
    SELECT file_id, entity, landed_on, map_from_entries([
        (name, nullif(fields[list_position(header, name)], '')) FOR name IN list_distinct(header) IF name <> ''
    ]) AS field
    FROM records
),
raw_orders AS (
    SELECT field['order_id'] AS order_id, field['customer_id'] AS customer_id,
        field['order_status'] AS order_status, field['order_purchase_timestamp'] AS order_purchase_timestamp,
        field['order_note'] AS order_note, field['sales_channel'] AS sales_channel, landed_on, file_id
    FROM landed WHERE entity = 'orders'
),
raw_order_items AS (
    SELECT field['order_id'] AS order_id, field['order_item_id'] AS order_item_id,
        field['product_id'] AS product_id, field['price'] AS price, field['freight_value'] AS freight_value,
        field['coupon_code'] AS coupon_code, landed_on, file_id
    FROM landed WHERE entity = 'order_items'
),
raw_products AS (
    SELECT field['product_id'] AS product_id, field['product_category_name'] AS product_category_name, landed_on, file_id
    FROM landed WHERE entity = 'products'
),
raw_customers AS (
    SELECT field['customer_id'] AS customer_id, field['customer_unique_id'] AS customer_unique_id,
        field['customer_city'] AS customer_city, field['customer_state'] AS customer_state, landed_on, file_id
    FROM landed WHERE entity = 'customers'
)
