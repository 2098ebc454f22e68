-- Per order: hours to approve, days to carrier, days to customer and days against the promise.
SELECT
    order_id,
    (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 1e6 / 3600.0 AS hours_to_approve,
    (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 1e6 / 86400.0 AS days_to_carrier,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 1e6 / 86400.0 AS days_to_customer,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 1e6 / 86400.0 AS days_vs_estimate
FROM order_headers
