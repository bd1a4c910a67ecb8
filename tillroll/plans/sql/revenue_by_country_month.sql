-- revenue_by_country_month: final select over the warehouse views.
SELECT c.country_name, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(sum(f.revenue) AS DECIMAL(24, 4)) AS revenue, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM f_transactions f JOIN d_dates d ON d.date_id = f.date_id JOIN d_customers c ON c.customer_id = f.customer_id
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
