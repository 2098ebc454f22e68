-- Lines, orders, sellers, revenue, freight and mean price per product category.
SELECT
    p.product_category_name,
    COUNT(*) AS item_rows,
    COUNT(DISTINCT oi.order_id) AS orders,
    COUNT(DISTINCT oi.seller_id) AS sellers,
    CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS revenue,
    CAST(SUM(oi.freight_value) AS DECIMAL(22, 2)) AS freight,
    CAST(SUM(oi.price) AS DOUBLE) / COUNT(*) AS avg_price
FROM order_items oi
LEFT JOIN products p ON p.product_id = oi.product_id
GROUP BY 1
