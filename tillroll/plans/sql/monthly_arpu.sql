-- monthly_arpu: final select over the warehouse views.
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(sum(f.revenue) AS DOUBLE) / count(DISTINCT f.customer_id) AS arpu
FROM f_transactions f JOIN d_dates d ON d.date_id = f.date_id
GROUP BY 1, 2 ORDER BY 1, 2
