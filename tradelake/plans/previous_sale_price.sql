WITH lines AS (
    SELECT DISTINCT order_id, order_item_id, product_id, order_purchase_timestamp AS sold_at, price
    FROM order_items JOIN order_headers USING (order_id)
)
SELECT line.*, earlier.sold_at AS previous_sold_at, earlier.price AS previous_price, line.price - earlier.price AS price_change
FROM lines AS line
LEFT JOIN LATERAL (
    SELECT sold_at, price FROM lines AS other
    WHERE other.product_id = line.product_id AND other.sold_at < line.sold_at
    ORDER BY sold_at DESC, order_id DESC, order_item_id DESC
    LIMIT 1
) AS earlier ON true
