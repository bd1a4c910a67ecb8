-- top_customers_by_revenue: final select over the warehouse views.
WITH totals AS (SELECT customer_id, sum(revenue) AS revenue FROM f_transactions GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS revenue_rank,
       customer_id, CAST(revenue AS DECIMAL(24, 4)) AS revenue,
       CAST(revenue AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM f_transactions) AS share
FROM totals ORDER BY revenue DESC, customer_id LIMIT 10
