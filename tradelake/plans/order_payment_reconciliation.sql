-- Per order: distinct lines' price plus freight against distinct payments.
WITH i AS (
    SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(22, 2)) AS items_total
    FROM (SELECT DISTINCT * FROM order_items) t GROUP BY 1
), p AS (
    SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(22, 2)) AS paid_total
    FROM (SELECT DISTINCT * FROM order_payments) t GROUP BY 1
)
SELECT
    COALESCE(i.order_id, p.order_id) AS order_id,
    i.items_total,
    p.paid_total,
    CAST(p.paid_total - i.items_total AS DECIMAL(23, 2)) AS difference,
    COALESCE(p.paid_total = i.items_total, FALSE) AS matched
FROM i FULL OUTER JOIN p ON p.order_id = i.order_id
