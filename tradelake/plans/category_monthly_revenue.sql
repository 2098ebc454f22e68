-- Lines, orders and revenue per product category and purchase month, kept orders only.
SELECT
    p.product_category_name,
    date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
    COUNT(*) AS item_rows,
    COUNT(DISTINCT oi.order_id) AS orders,
    CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS revenue
FROM order_items oi
JOIN order_headers o ON o.order_id = oi.order_id
LEFT JOIN products p ON p.product_id = oi.product_id
WHERE o.order_status IS NOT NULL AND lower(o.order_status) NOT LIKE '%cancel%'
GROUP BY 1, 2
