-- Experience per buyer (customer_unique_id) with each line and each review row counted once.
WITH ko AS (
    SELECT c.customer_unique_id AS k, o.order_id, o.order_approved_at
    FROM customers c
    JOIN order_headers o ON o.customer_id = c.customer_id
), ords AS (
    SELECT k, MAX(order_approved_at) AS last_order_date, COUNT(DISTINCT order_id) AS qty_orders
    FROM ko GROUP BY k
), rv AS (
    SELECT ko.k, COUNT(DISTINCT r.review_id) AS qty_reviews,
           CAST(SUM(r.review_score) AS DOUBLE) / NULLIF(COUNT(r.review_score), 0) AS avg_review_score
    FROM ko JOIN order_reviews r ON r.order_id = ko.order_id
    GROUP BY ko.k
), it AS (
    SELECT ko.k, CAST(SUM(oi.price) AS DECIMAL(22, 2)) AS ltv
    FROM ko JOIN order_items oi ON oi.order_id = ko.order_id
    GROUP BY ko.k
)
SELECT
    c.k AS customer_unique_id,
    COALESCE(rv.qty_reviews, 0) AS qty_reviews,
    rv.avg_review_score,
    ords.last_order_date,
    COALESCE(ords.qty_orders, 0) AS qty_orders,
    it.ltv
FROM (SELECT DISTINCT customer_unique_id AS k FROM customers) c
LEFT JOIN ords ON ords.k = c.k
LEFT JOIN rv ON rv.k = c.k
LEFT JOIN it ON it.k = c.k
