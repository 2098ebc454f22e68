-- The order columns the marts carry, renamed for reading.
SELECT order_id, customer_id,
       order_purchase_timestamp AS purchased_at,
       order_approved_at AS approved_at,
       order_delivered_carrier_date AS handed_to_carrier_at,
       order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS promised_for
FROM order_headers
