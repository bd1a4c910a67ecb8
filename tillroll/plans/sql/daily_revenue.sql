-- daily_revenue: final select over the warehouse views.
SELECT d.full_date,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(24, 4)) AS revenue,
       CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices,
       CAST(count(f.transaction_id) AS BIGINT) AS lines
FROM d_dates d LEFT JOIN f_transactions f ON f.date_id = d.date_id
GROUP BY 1 ORDER BY 1
