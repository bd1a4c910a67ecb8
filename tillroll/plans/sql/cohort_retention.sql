-- cohort_retention: final select over the warehouse views.
WITH cells AS (
    SELECT first_month AS cohort_month,
           CAST((year(month_start) - year(first_month)) * 12 + month(month_start) - month(first_month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM customer_months GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, CAST(c.active_customers AS BIGINT) AS active_customers,
       CAST(s.active_customers AS BIGINT) AS cohort_size,
       CAST(c.active_customers AS DOUBLE) / s.active_customers AS share
FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.months_since = 0
ORDER BY 1, 2
