-- Delivered orders, mean days to deliver and late share per buyer state.
SELECT
    c.customer_state,
    COUNT(*) AS delivered_orders,
    AVG((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 1e6 / 86400.0) AS avg_delivery_days,
    COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
    CAST(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS DOUBLE)
        / COUNT(*) AS late_share
FROM order_headers o
LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
