-- Orders, cancellations, item revenue, freight and payments per purchase month.
WITH h AS (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS month,
           lower(order_status) LIKE '%cancel%' AS canceled,
           order_status IS NOT NULL AND lower(order_status) NOT LIKE '%cancel%' AS kept
    FROM order_headers
), m AS (
    SELECT month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE canceled) AS canceled_orders FROM h GROUP BY 1
), it AS (
    SELECT h.month, CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS item_revenue,
           CAST(SUM(oi.freight_value) AS DECIMAL(22, 2)) AS freight
    FROM order_items oi JOIN h ON h.order_id = oi.order_id WHERE h.kept GROUP BY 1
), pay AS (
    SELECT h.month, CAST(SUM(p.payment_value) AS DECIMAL(22, 2)) AS payments
    FROM order_payments p JOIN h ON h.order_id = p.order_id WHERE h.kept GROUP BY 1
)
SELECT m.month, m.orders, m.canceled_orders, it.item_revenue, it.freight, pay.payments
FROM m LEFT JOIN it ON it.month = m.month LEFT JOIN pay ON pay.month = m.month
