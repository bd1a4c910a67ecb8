-- days_without_sales: final select over the warehouse views.
SELECT d.date_id, d.full_date, CAST(isodow(d.full_date) AS INTEGER) AS iso_day_of_week
FROM d_dates d WHERE NOT EXISTS (SELECT 1 FROM f_transactions f WHERE f.date_id = d.date_id)
ORDER BY 1
