-- Item count, distinct products, price and freight per (order, seller).
SELECT
    order_id,
    seller_id,
    COUNT(product_id) AS products_on_order,
    COUNT(DISTINCT product_id) AS distinct_products_on_order,
    CAST(SUM(price) AS DECIMAL(22, 2)) AS itens_price,
    CAST(SUM(freight_value) AS DECIMAL(22, 2)) AS order_freight_value
FROM order_items
GROUP BY 1, 2
