-- Lines, orders, revenue and freight per (seller state, buyer state).
SELECT
    s.seller_state,
    c.customer_state,
    COUNT(*) AS item_rows,
    COUNT(DISTINCT oi.order_id) AS orders,
    CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS revenue,
    CAST(SUM(oi.freight_value) AS DECIMAL(22, 2)) AS freight
FROM order_items oi
JOIN sellers s ON s.seller_id = oi.seller_id
JOIN order_headers o ON o.order_id = oi.order_id
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
