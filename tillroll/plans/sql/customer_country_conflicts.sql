-- Countries of customers that have lines in two or more, ranked as for the customer table.
SELECT customer_id, country_name AS country, CAST(votes AS BIGINT) AS rows_count, latest AS last_invoice_ts,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY votes DESC, latest DESC, country_name) AS INTEGER) AS country_rank
FROM country_votes
WHERE customer_id IN (SELECT customer_id FROM country_votes GROUP BY 1 HAVING count(*) >= 2)
