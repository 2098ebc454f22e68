-- Mean line price per seller and mean score of the reviews of its matched orders.
WITH p AS (
    SELECT seller_id, CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_item_sold_price FROM order_items GROUP BY 1
), s AS (
    SELECT so.seller_id, AVG(r.review_score) AS avg_review_score
    FROM (SELECT DISTINCT oi.seller_id, oi.order_id FROM order_items oi
          JOIN order_headers o ON o.order_id = oi.order_id) so
    JOIN order_reviews r ON r.order_id = so.order_id
    GROUP BY 1
)
SELECT p.seller_id, p.avg_item_sold_price, s.avg_review_score FROM p LEFT JOIN s ON s.seller_id = p.seller_id
