-- line_collapse_report: final select over the warehouse views.
SELECT s.invoice_no, p.product_id, s.quantity, s.unit_price, CAST(count(*) AS BIGINT) AS staging_rows,
       CAST(count(DISTINCT s.product_description) AS BIGINT) AS descriptions,
       CAST((count(*) - 1) * s.quantity * s.unit_price AS DECIMAL(24, 4)) AS lost_amount
FROM staging s JOIN products p ON p.stock_code = s.stock_code
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
