-- The ten sellers with the most revenue from orders that are not cancelled.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, seller_id ASC) AS INTEGER) AS rank, seller_id, revenue
FROM (
    SELECT oi.seller_id, CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS revenue
    FROM order_items oi JOIN order_headers o ON o.order_id = oi.order_id
    WHERE o.order_status IS NOT NULL AND lower(o.order_status) NOT LIKE '%cancel%'
    GROUP BY 1
) t
QUALIFY rank <= 10
