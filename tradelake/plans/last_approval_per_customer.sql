-- Latest approval time per buyer record that placed orders.
SELECT customer_id, MAX(order_approved_at) AS last_order_date FROM order_headers GROUP BY 1
