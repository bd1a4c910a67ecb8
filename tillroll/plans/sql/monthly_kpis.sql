-- monthly_kpis: final select over the warehouse views.
SELECT month_start, CAST(sum(revenue) AS DECIMAL(24, 4)) AS revenue,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS arpu,
       CAST(count(*) FILTER (WHERE first_month = month_start) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE first_month < month_start) AS BIGINT) AS returning_customers,
       CAST(count(*) FILTER (WHERE first_month < month_start) AS DOUBLE) / count(*) AS retention
FROM customer_months GROUP BY 1 ORDER BY 1
