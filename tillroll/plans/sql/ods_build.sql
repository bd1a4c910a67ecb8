-- ods_build: row counts of the tables the job publishes.
SELECT 'countries' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM countries
UNION ALL SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM customers
UNION ALL SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM invoices
UNION ALL SELECT 'invoice_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM invoice_lines
