-- Orders per lower-cased status.
SELECT lower(order_status) AS order_status, COUNT(*) AS orders FROM order_headers GROUP BY 1
