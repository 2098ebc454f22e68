-- Delivered orders per seller, how many were late and by how many days on average.
SELECT
    p.seller_id,
    COUNT(*) AS delivered_orders,
    COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
    CAST(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS DOUBLE)
        / COUNT(*) AS late_share,
    AVG((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 1e6 / 86400.0)
        FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS avg_days_late
FROM (SELECT DISTINCT seller_id, order_id FROM order_items) p
JOIN order_headers o ON o.order_id = p.order_id
WHERE lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
