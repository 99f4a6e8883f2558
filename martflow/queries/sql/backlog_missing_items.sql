-- uses: silver
SELECT *
FROM (SELECT order_id, min(landed_on) AS first_landed_on, min(landed_on) + 7 AS due_on FROM good_orders GROUP BY ALL) o
WHERE NOT EXISTS (SELECT 1 FROM good_items i WHERE i.order_id = o.order_id AND i.landed_on <= o.due_on)
