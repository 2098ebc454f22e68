-- Distinct people of each first-purchase month buying again n calendar months later.
WITH po AS (
    SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
), coh AS (
    SELECT person, MIN(month) AS cohort_month FROM po GROUP BY 1
)
SELECT
    coh.cohort_month,
    CAST((year(po.month) - year(coh.cohort_month)) * 12 + month(po.month) - month(coh.cohort_month) AS INTEGER)
        AS months_since,
    COUNT(*) AS buyers
FROM po JOIN coh ON coh.person = po.person
GROUP BY 1, 2
