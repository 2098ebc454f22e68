-- Rows, orders, amount, mean installments and longest sequence per payment type.
SELECT
    payment_type,
    COUNT(*) AS payment_rows,
    COUNT(DISTINCT order_id) AS orders,
    CAST(SUM(payment_value) AS DECIMAL(22, 2)) AS total_value,
    AVG(payment_installments) AS avg_installments,
    MAX(payment_sequential) AS max_sequential
FROM order_payments
GROUP BY 1
