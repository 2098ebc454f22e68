-- Orders, lines, revenue and freight per seller and purchase month, kept orders only.
SELECT
    oi.seller_id,
    date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
    COUNT(DISTINCT oi.order_id) AS orders,
    COUNT(*) AS item_rows,
    CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS revenue,
    CAST(SUM(oi.freight_value) AS DECIMAL(22, 2)) AS freight
FROM order_items oi
JOIN order_headers o ON o.order_id = oi.order_id
WHERE o.order_status IS NOT NULL AND lower(o.order_status) NOT LIKE '%cancel%'
GROUP BY 1, 2
