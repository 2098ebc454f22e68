-- Payment rows, orders, amount and mean payment per payment type and installment count.
SELECT
    payment_type,
    payment_installments,
    COUNT(*) AS payment_rows,
    COUNT(DISTINCT order_id) AS orders,
    CAST(SUM(payment_value) AS DECIMAL(22, 2)) AS total_value,
    CAST(SUM(payment_value) AS DOUBLE) / NULLIF(COUNT(payment_value), 0) AS avg_value
FROM order_payments
GROUP BY 1, 2
