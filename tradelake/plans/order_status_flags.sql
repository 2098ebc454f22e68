-- Per order, the value each status test yields.
SELECT
    order_id,
    order_status,
    CASE WHEN lower(order_status) = 'delivered' THEN order_id END AS delivered_order,
    CASE WHEN lower(order_status) LIKE '%cancel%' THEN order_id END AS canceled_order,
    CASE WHEN order_status IS NOT NULL AND lower(order_status) NOT LIKE '%cancel%' THEN 'kept' ELSE 'left_out' END
        AS sales_status
FROM order_headers
