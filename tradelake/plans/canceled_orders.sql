-- Orders whose status contains 'cancel' in any case.
SELECT order_id, order_status FROM order_headers WHERE lower(order_status) LIKE '%cancel%'
