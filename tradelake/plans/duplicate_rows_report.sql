-- Rows, exact repeats, first-column values and shared first-column values per raw table.
SELECT 'order_headers' AS table_name,
       (SELECT COUNT(*) FROM order_headers) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers)) AS distinct_rows,
       (SELECT COUNT(*) FROM order_headers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows,
       (SELECT COUNT(DISTINCT order_id) FROM order_headers) AS key_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_headers) WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING COUNT(*) >= 2)) AS shared_keys
UNION ALL
SELECT 'order_items' AS table_name,
       (SELECT COUNT(*) FROM order_items) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS key_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING COUNT(*) >= 2)) AS shared_keys
UNION ALL
SELECT 'order_payments' AS table_name,
       (SELECT COUNT(*) FROM order_payments) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows,
       (SELECT COUNT(*) FROM order_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments)) AS repeated_rows,
       (SELECT COUNT(DISTINCT order_id) FROM order_payments) AS key_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING COUNT(*) >= 2)) AS shared_keys
UNION ALL
SELECT 'order_reviews' AS table_name,
       (SELECT COUNT(*) FROM order_reviews) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows,
       (SELECT COUNT(*) FROM order_reviews) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS repeated_rows,
       (SELECT COUNT(DISTINCT review_id) FROM order_reviews) AS key_values,
       (SELECT COUNT(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_id IS NOT NULL
                              GROUP BY review_id HAVING COUNT(*) >= 2)) AS shared_keys
UNION ALL
SELECT 'customers' AS table_name,
       (SELECT COUNT(*) FROM customers) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows,
       (SELECT COUNT(DISTINCT customer_id) FROM customers) AS key_values,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING COUNT(*) >= 2)) AS shared_keys
UNION ALL
SELECT 'sellers' AS table_name,
       (SELECT COUNT(*) FROM sellers) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows,
       (SELECT COUNT(*) FROM sellers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)) AS repeated_rows,
       (SELECT COUNT(DISTINCT seller_id) FROM sellers) AS key_values,
       (SELECT COUNT(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers) WHERE seller_id IS NOT NULL
                              GROUP BY seller_id HAVING COUNT(*) >= 2)) AS shared_keys
UNION ALL
SELECT 'products' AS table_name,
       (SELECT COUNT(*) FROM products) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows,
       (SELECT COUNT(DISTINCT product_id) FROM products) AS key_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL
                              GROUP BY product_id HAVING COUNT(*) >= 2)) AS shared_keys
