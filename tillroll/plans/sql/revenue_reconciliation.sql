-- revenue_reconciliation: final select over the warehouse views.
WITH s AS (
    SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
           sum(CAST(quantity * unit_price AS DECIMAL(14, 4))) AS staging_revenue
    FROM staging GROUP BY 1, 2),
f AS (
    SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100) % 100 AS INTEGER) AS month,
           sum(revenue) AS fact_revenue
    FROM f_transactions GROUP BY 1, 2)
SELECT coalesce(s.year, f.year) AS year, coalesce(s.month, f.month) AS month,
       CAST(coalesce(s.staging_revenue, 0) AS DECIMAL(24, 4)) AS staging_revenue,
       CAST(coalesce(f.fact_revenue, 0) AS DECIMAL(24, 4)) AS fact_revenue,
       CAST(coalesce(s.staging_revenue, 0) - coalesce(f.fact_revenue, 0) AS DECIMAL(25, 4)) AS difference
FROM s FULL OUTER JOIN f ON s.year = f.year AND s.month = f.month
ORDER BY 1, 2
