-- Each order with each of its reviews; orders without reviews kept once.
SELECT o.order_id, o.customer_id, o.order_status, r.review_id, r.review_score
FROM order_headers o
LEFT JOIN order_reviews r ON r.order_id = o.order_id
