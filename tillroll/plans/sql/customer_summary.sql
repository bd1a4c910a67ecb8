-- customer_summary: final select over the warehouse views.
SELECT c.customer_id, c.country_name, c.first_invoice_date,
       max(d.full_date) AS last_invoice_date,
       CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices,
       CAST(count(f.transaction_id) AS BIGINT) AS lines,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(24, 4)) AS revenue,
       CAST(count(DISTINCT date_trunc('month', d.full_date)) AS BIGINT) AS active_months
FROM d_customers c
LEFT JOIN f_transactions f ON f.customer_id = c.customer_id
LEFT JOIN d_dates d ON d.date_id = f.date_id
GROUP BY 1, 2, 3
