-- Per person: buyer records, orders, first and last purchase, repeat flag.
WITH rec AS (
    SELECT customer_unique_id, COUNT(*) AS records FROM customers GROUP BY 1
), po AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders,
           MIN(o.order_purchase_timestamp) AS first_purchase, MAX(o.order_purchase_timestamp) AS last_purchase
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
)
SELECT rec.customer_unique_id, rec.records, COALESCE(po.orders, 0) AS orders,
       po.first_purchase, po.last_purchase, COALESCE(po.orders, 0) >= 2 AS repeat_buyer
FROM rec LEFT JOIN po ON po.customer_unique_id = rec.customer_unique_id
