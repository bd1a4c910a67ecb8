-- monthly_retention: final select over the warehouse views.
SELECT month_start,
       CAST(count(*) FILTER (WHERE first_month < month_start) AS DOUBLE) / count(*) AS retention
FROM customer_months GROUP BY 1 ORDER BY 1
