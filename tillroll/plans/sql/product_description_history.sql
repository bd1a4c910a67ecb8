-- product_description_history: final select over the warehouse views.
SELECT s.stock_code, s.product_description, min(s.invoice_ts) AS first_seen,
       max(s.invoice_ts) AS last_seen, CAST(count(*) AS BIGINT) AS rows,
       coalesce(s.product_description = p.product_description, false) AS is_current
FROM staging s LEFT JOIN products p ON p.stock_code = s.stock_code
WHERE s.stock_code IN (SELECT stock_code FROM staging GROUP BY 1 HAVING count(DISTINCT product_description) >= 2)
GROUP BY s.stock_code, s.product_description, p.product_description
