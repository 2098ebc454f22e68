-- Each order line with its product's category.
SELECT oi.order_id, oi.order_item_id, oi.product_id, oi.seller_id, p.product_category_name
FROM order_items oi
LEFT JOIN products p ON p.product_id = oi.product_id
