-- mart_shapes: final select over the warehouse views.
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(columns AS INTEGER) AS columns FROM (
    SELECT 'd_customers' AS table_name, (SELECT count(*) FROM d_customers) AS rows, 5 AS columns
    UNION ALL SELECT 'd_dates', (SELECT count(*) FROM d_dates), 9
    UNION ALL SELECT 'd_products', (SELECT count(*) FROM d_products), 5
    UNION ALL SELECT 'f_transactions', (SELECT count(*) FROM f_transactions), 10)
