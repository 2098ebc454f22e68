-- The first 1000 order lines by order id, then line number.
SELECT * FROM order_items ORDER BY order_id, order_item_id LIMIT 1000
