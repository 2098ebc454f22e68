-- Each category's three products with the most lines.
SELECT product_category_name, rank, product_id, item_rows
FROM (
    SELECT p.product_category_name, oi.product_id, COUNT(*) AS item_rows,
           CAST(ROW_NUMBER() OVER (PARTITION BY p.product_category_name ORDER BY COUNT(*) DESC, oi.product_id ASC)
                AS INTEGER) AS rank
    FROM order_items oi JOIN products p ON p.product_id = oi.product_id
    GROUP BY 1, 2
) t
WHERE rank <= 3
