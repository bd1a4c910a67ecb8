-- source_profile: final select over the warehouse views.
SELECT source_sheet, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT (invoice, stock_code, description, quantity, invoice_date, price, customer_id, country)) AS BIGINT) AS duplicates,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customer_id,
       CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS missing_description,
       min(ts) AS date_min, max(ts) AS date_max
FROM (SELECT r.*, CASE WHEN regexp_full_match(trim(invoice_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             THEN try_strptime(trim(invoice_date, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts FROM invoice_rows r)
GROUP BY 1 ORDER BY 1
