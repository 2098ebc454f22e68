-- Number of sellers with each count of distinct cancelled orders.
SELECT canceled_orders, COUNT(*) AS sellers
FROM (
    SELECT s.seller_id, COUNT(DISTINCT CASE WHEN lower(o.order_status) LIKE '%cancel%' THEN o.order_id END)
        AS canceled_orders
    FROM sellers s
    LEFT JOIN order_items oi ON oi.seller_id = s.seller_id
    LEFT JOIN order_headers o ON o.order_id = oi.order_id
    GROUP BY 1
) t
GROUP BY 1
