-- Reviews, mean score and low-score share for on-time, late and undelivered orders.
SELECT
    delivery,
    COUNT(*) AS reviews,
    AVG(review_score) AS avg_score,
    CAST(COUNT(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / COUNT(*) AS low_share
FROM (
    SELECT
        r.review_score,
        CASE
            WHEN lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                 AND o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 'on_time'
            WHEN lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                 AND o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 'late'
            ELSE 'not_delivered'
        END AS delivery
    FROM order_reviews r
    JOIN order_headers o ON o.order_id = r.order_id
) t
GROUP BY 1
