-- Null count per column of the order headers.
SELECT 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count, COUNT(*) FILTER (WHERE order_id IS NULL) = 0 AS success FROM order_headers
UNION ALL
SELECT 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count, COUNT(*) FILTER (WHERE customer_id IS NULL) = 0 AS success FROM order_headers
UNION ALL
SELECT 'order_status' AS column_name, COUNT(*) FILTER (WHERE order_status IS NULL) AS null_count, COUNT(*) FILTER (WHERE order_status IS NULL) = 0 AS success FROM order_headers
UNION ALL
SELECT 'order_purchase_timestamp' AS column_name, COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count, COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) = 0 AS success FROM order_headers
UNION ALL
SELECT 'order_approved_at' AS column_name, COUNT(*) FILTER (WHERE order_approved_at IS NULL) AS null_count, COUNT(*) FILTER (WHERE order_approved_at IS NULL) = 0 AS success FROM order_headers
UNION ALL
SELECT 'order_delivered_carrier_date' AS column_name, COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) = 0 AS success FROM order_headers
UNION ALL
SELECT 'order_delivered_customer_date' AS column_name, COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) = 0 AS success FROM order_headers
UNION ALL
SELECT 'order_estimated_delivery_date' AS column_name, COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NULL) = 0 AS success FROM order_headers
