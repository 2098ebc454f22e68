-- Reviews, mean score and low-score share per seller and review month.
SELECT
    p.seller_id,
    date_trunc('month', r.review_creation_date)::DATE AS month,
    COUNT(*) AS reviews,
    AVG(r.review_score) AS avg_score,
    CAST(COUNT(*) FILTER (WHERE r.review_score <= 2) AS DOUBLE) / COUNT(*) AS low_share
FROM (
    SELECT DISTINCT oi.seller_id, oi.order_id
    FROM order_items oi JOIN order_headers o ON o.order_id = oi.order_id
) p
JOIN order_reviews r ON r.order_id = p.order_id
GROUP BY 1, 2
