-- cross_sheet_duplicates: final select over the warehouse views.
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(count(DISTINCT source_sheet) AS INTEGER) AS sheets, CAST(count(*) AS BIGINT) AS copies
FROM invoice_rows
GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
HAVING count(DISTINCT source_sheet) >= 2
