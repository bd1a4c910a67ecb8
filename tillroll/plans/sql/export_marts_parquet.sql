-- export_marts_parquet: row counts of the tables the job publishes.
SELECT 'd_dates' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM d_dates
UNION ALL SELECT 'd_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM d_customers
UNION ALL SELECT 'd_products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM d_products
UNION ALL SELECT 'f_transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM f_transactions
