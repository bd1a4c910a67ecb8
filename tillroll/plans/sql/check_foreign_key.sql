-- check_foreign_key: final select over the warehouse views.
SELECT 'staging_typed' AS table_name, 'invoice_no' AS constraint_name, 'foreign_key' AS kind,
       CAST(count(*) AS BIGINT) AS violations
FROM typed t WHERE t.invoice_no IS NOT NULL AND t.invoice_no NOT IN (SELECT invoice_no FROM invoices)
