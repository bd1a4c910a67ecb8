-- unused_countries: final select over the warehouse views.
SELECT c.country_id, c.country_name, CAST(count(*) AS BIGINT) AS staging_rows
FROM countries c JOIN staging s ON s.country = c.country_name
WHERE c.country_id NOT IN (SELECT country_id FROM customers)
GROUP BY 1, 2
