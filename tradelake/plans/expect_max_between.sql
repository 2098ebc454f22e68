-- The highest review score must lie between 0 and 5.
SELECT 'review_score' AS column_name, CAST(MAX(review_score) AS DOUBLE) AS observed_max,
       COALESCE(MAX(review_score) BETWEEN 0 AND 5, FALSE) AS success
FROM order_reviews
