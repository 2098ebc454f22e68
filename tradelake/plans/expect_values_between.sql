-- Every non-null review score must lie between 0 and 5.
SELECT 'review_score' AS column_name,
       COUNT(*) FILTER (WHERE review_score < 0 OR review_score > 5) AS out_of_range,
       COUNT(*) FILTER (WHERE review_score < 0 OR review_score > 5) = 0 AS success
FROM order_reviews
