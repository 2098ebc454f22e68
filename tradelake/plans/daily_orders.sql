-- Orders, cancellations, distinct buyers and kept-order revenue per purchase day.
WITH d AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, COUNT(*) AS orders,
           COUNT(*) FILTER (WHERE lower(o.order_status) LIKE '%cancel%') AS canceled_orders,
           COUNT(DISTINCT c.customer_unique_id) AS buyers
    FROM order_headers o LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
), r AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS item_revenue
    FROM order_items oi JOIN order_headers o ON o.order_id = oi.order_id
    WHERE o.order_status IS NOT NULL AND lower(o.order_status) NOT LIKE '%cancel%'
    GROUP BY 1
)
SELECT d.day, d.orders, d.canceled_orders, d.buyers, r.item_revenue
FROM d LEFT JOIN r ON r.day = d.day
