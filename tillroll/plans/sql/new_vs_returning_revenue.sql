-- new_vs_returning_revenue: final select over the warehouse views.
SELECT month_start,
       CAST(coalesce(sum(revenue) FILTER (WHERE first_month = month_start), 0) AS DECIMAL(24, 4)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE first_month < month_start), 0) AS DECIMAL(24, 4)) AS returning_revenue
FROM customer_months GROUP BY 1 ORDER BY 1
