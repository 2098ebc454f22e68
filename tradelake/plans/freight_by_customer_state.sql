-- Lines, revenue and freight per buyer state, freight as a share of revenue.
SELECT
    c.customer_state,
    COUNT(*) AS item_rows,
    CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS revenue,
    CAST(SUM(oi.freight_value) AS DECIMAL(22, 2)) AS freight,
    CAST(SUM(oi.freight_value) AS DOUBLE) / NULLIF(CAST(SUM(oi.price) AS DOUBLE), 0) AS freight_ratio
FROM order_items oi
JOIN order_headers o ON o.order_id = oi.order_id
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1
