-- product_first_sale: final select over the warehouse views.
SELECT f.product_id, p.stock_code,
       min(d.full_date) AS first_sale_date, max(d.full_date) AS last_sale_date,
       CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices,
       CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.revenue) AS DECIMAL(24, 4)) AS revenue
FROM f_transactions f JOIN d_dates d ON d.date_id = f.date_id JOIN d_products p ON p.product_id = f.product_id
GROUP BY 1, 2
