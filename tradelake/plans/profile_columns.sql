-- Type, rows and non-null values of every column of the seven raw tables.
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(order_id) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(customer_id) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(order_status) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(order_purchase_timestamp) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(order_approved_at) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(order_delivered_carrier_date) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(order_delivered_customer_date) AS non_null FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(order_estimated_delivery_date) AS non_null FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(order_id) AS non_null FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(order_item_id) AS non_null FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_id) AS non_null FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(seller_id) AS non_null FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(shipping_limit_date) AS non_null FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'decimal(12,2)' AS data_type, COUNT(*) AS row_count, COUNT(price) AS non_null FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'decimal(12,2)' AS data_type, COUNT(*) AS row_count, COUNT(freight_value) AS non_null FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(order_id) AS non_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(payment_sequential) AS non_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(payment_type) AS non_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(payment_installments) AS non_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'decimal(12,2)' AS data_type, COUNT(*) AS row_count, COUNT(payment_value) AS non_null FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(review_id) AS non_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(order_id) AS non_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(review_score) AS non_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(review_comment_title) AS non_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(review_comment_message) AS non_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(review_creation_date) AS non_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS row_count, COUNT(review_answer_timestamp) AS non_null FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(customer_id) AS non_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(customer_unique_id) AS non_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(customer_zip_code_prefix) AS non_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(customer_city) AS non_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(customer_state) AS non_null FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(seller_id) AS non_null FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(seller_zip_code_prefix) AS non_null FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(seller_city) AS non_null FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(seller_state) AS non_null FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_id) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_category_name) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_name_lenght) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_description_lenght) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_photos_qty) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_weight_g) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_length_cm) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_height_cm) AS non_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(product_width_cm) AS non_null FROM products
