-- Each seller state's top seller by revenue from kept orders, ties by seller id.
SELECT seller_state, seller_id, revenue
FROM (
    SELECT s.seller_state, s.seller_id, r.revenue,
           ROW_NUMBER() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC, s.seller_id ASC) AS rk
    FROM sellers s
    JOIN (
        SELECT oi.seller_id, CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS revenue
        FROM order_items oi JOIN order_headers o ON o.order_id = oi.order_id
        WHERE o.order_status IS NOT NULL AND lower(o.order_status) NOT LIKE '%cancel%'
        GROUP BY 1
    ) r ON r.seller_id = s.seller_id
) t
WHERE rk = 1
