-- Price sum over each seller's lines of known, non-cancelled orders.
SELECT oi.seller_id,
       CAST(SUM(CASE WHEN o.order_status IS NOT NULL AND lower(o.order_status) NOT LIKE '%cancel%' THEN oi.price END)
            AS DECIMAL(22, 2)) AS seller_sold_amount
FROM order_items oi
LEFT JOIN order_headers o ON o.order_id = oi.order_id
GROUP BY 1
