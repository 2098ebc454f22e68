-- Sellers per state, active sellers, and their lines and revenue.
SELECT
    s.seller_state,
    COUNT(*) AS sellers,
    COUNT(*) FILTER (WHERE l.n IS NOT NULL) AS active_sellers,
    COALESCE(SUM(l.n), 0) AS item_rows,
    CAST(SUM(l.revenue) AS DECIMAL(22, 2)) AS revenue
FROM sellers s
LEFT JOIN (SELECT seller_id, COUNT(*) AS n, SUM(price) AS revenue FROM order_items GROUP BY 1) l
    ON l.seller_id = s.seller_id
GROUP BY 1
