-- warehouse_build: row counts of the tables the job publishes.
SELECT 'raw' AS layer, 'raw_invoice_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM invoice_rows
UNION ALL SELECT 'staging' AS layer, 'stg_invoice_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM staging
UNION ALL SELECT 'ods' AS layer, 'countries' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM countries
UNION ALL SELECT 'ods' AS layer, 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM customers
UNION ALL SELECT 'ods' AS layer, 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL SELECT 'ods' AS layer, 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM invoices
UNION ALL SELECT 'ods' AS layer, 'invoice_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM invoice_lines
UNION ALL SELECT 'marts' AS layer, 'd_dates' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM d_dates
UNION ALL SELECT 'marts' AS layer, 'd_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM d_customers
UNION ALL SELECT 'marts' AS layer, 'd_products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM d_products
UNION ALL SELECT 'marts' AS layer, 'f_transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM f_transactions
