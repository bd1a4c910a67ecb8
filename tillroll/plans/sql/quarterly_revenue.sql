-- quarterly_revenue: final select over the warehouse views.
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.quarter AS INTEGER) AS quarter,
       CAST(sum(f.revenue) AS DECIMAL(24, 4)) AS revenue, CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices
FROM f_transactions f JOIN d_dates d ON d.date_id = f.date_id
GROUP BY 1, 2 ORDER BY 1, 2
