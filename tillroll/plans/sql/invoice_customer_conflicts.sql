-- invoice_customer_conflicts: final select over the warehouse views.
SELECT invoice_no, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id, CAST(count(*) AS BIGINT) AS lines
FROM staging GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
