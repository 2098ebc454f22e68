-- Orders with an approval time.
SELECT order_id, customer_id, order_approved_at FROM order_headers WHERE order_approved_at IS NOT NULL
