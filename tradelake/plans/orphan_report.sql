-- Child rows pointing to a missing parent, per link between the raw tables.
SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN p.k IS NULL THEN c.order_id END) AS orphan_keys
FROM order_items c LEFT JOIN (SELECT DISTINCT order_id AS k FROM order_headers) p ON p.k = c.order_id
WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN p.k IS NULL THEN c.product_id END) AS orphan_keys
FROM order_items c LEFT JOIN (SELECT DISTINCT product_id AS k FROM products) p ON p.k = c.product_id
WHERE c.product_id IS NOT NULL
UNION ALL
SELECT 'order_items' AS child_table, 'seller_id' AS child_column, 'sellers' AS parent_table,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN p.k IS NULL THEN c.seller_id END) AS orphan_keys
FROM order_items c LEFT JOIN (SELECT DISTINCT seller_id AS k FROM sellers) p ON p.k = c.seller_id
WHERE c.seller_id IS NOT NULL
UNION ALL
SELECT 'order_headers' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN p.k IS NULL THEN c.customer_id END) AS orphan_keys
FROM order_headers c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM customers) p ON p.k = c.customer_id
WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'order_payments' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN p.k IS NULL THEN c.order_id END) AS orphan_keys
FROM order_payments c LEFT JOIN (SELECT DISTINCT order_id AS k FROM order_headers) p ON p.k = c.order_id
WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN p.k IS NULL THEN c.order_id END) AS orphan_keys
FROM order_reviews c LEFT JOIN (SELECT DISTINCT order_id AS k FROM order_headers) p ON p.k = c.order_id
WHERE c.order_id IS NOT NULL
