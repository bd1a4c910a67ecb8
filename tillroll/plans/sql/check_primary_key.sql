-- check_primary_key: final select over the direct build views.
-- views: direct
SELECT 'd_customers' AS table_name, 'customer_id' AS constraint_name, 'primary_key' AS kind,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR n > 1) AS BIGINT) AS violations
FROM (SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS n FROM direct_d_customers)
