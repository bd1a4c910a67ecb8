-- product_monthly_sales: final select over the warehouse views.
SELECT f.product_id, p.stock_code, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.revenue) AS DECIMAL(24, 4)) AS revenue,
       CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices
FROM f_transactions f JOIN d_dates d ON d.date_id = f.date_id JOIN d_products p ON p.product_id = f.product_id
GROUP BY 1, 2, 3, 4
