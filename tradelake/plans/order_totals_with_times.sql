-- Order-and-seller totals with their order's purchase time; the header's id stays visible.
SELECT op.*, o.order_id AS header_order_id, o.order_purchase_timestamp
FROM (
    SELECT order_id, seller_id,
           COUNT(product_id) AS products_on_order,
           COUNT(DISTINCT product_id) AS distinct_products_on_order,
           CAST(SUM(price) AS DECIMAL(22, 2)) AS itens_price,
           CAST(SUM(freight_value) AS DECIMAL(22, 2)) AS order_freight_value
    FROM order_items GROUP BY 1, 2
) op
LEFT JOIN order_headers o ON o.order_id = op.order_id
