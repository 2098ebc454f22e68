-- Per seller: distinct matched orders, delivered and cancelled ones.
SELECT
    oi.seller_id,
    COUNT(DISTINCT o.order_id) AS orders,
    COUNT(DISTINCT CASE WHEN lower(o.order_status) = 'delivered' THEN o.order_id END) AS delivered_orders,
    COUNT(DISTINCT CASE WHEN lower(o.order_status) LIKE '%cancel%' THEN o.order_id END) AS canceled_orders
FROM order_items oi
LEFT JOIN order_headers o ON o.order_id = oi.order_id
GROUP BY 1
