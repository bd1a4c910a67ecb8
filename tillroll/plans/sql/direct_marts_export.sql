-- direct_marts_export: row counts of the tables the job publishes.
-- views: direct
SELECT 'd_dates' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM direct_d_dates
UNION ALL SELECT 'd_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM direct_d_customers
UNION ALL SELECT 'd_products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM direct_d_products
UNION ALL SELECT 'f_transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM direct_f_transactions
UNION ALL SELECT 'source' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM sheet_rows
