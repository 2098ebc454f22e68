-- Price sum of each buyer record's order lines, null when it has none.
SELECT c.customer_id, CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS ltv
FROM (SELECT DISTINCT customer_id FROM customers) c
LEFT JOIN order_headers o ON o.customer_id = c.customer_id
LEFT JOIN order_items oi ON oi.order_id = o.order_id
GROUP BY 1
