-- invoice_totals: final select over the warehouse views.
SELECT f.invoice_no, i.customer_id, i.invoice_ts, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT f.product_id) AS BIGINT) AS distinct_products,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.revenue) AS DECIMAL(24, 4)) AS amount
FROM f_transactions f JOIN invoices i ON i.invoice_no = f.invoice_no
GROUP BY 1, 2, 3
