-- monthly_new_customers: final select over the warehouse views.
SELECT CAST(year(first_invoice_date) AS INTEGER) AS year,
       CAST(month(first_invoice_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS new_customers
FROM d_customers GROUP BY 1, 2 ORDER BY 1, 2
