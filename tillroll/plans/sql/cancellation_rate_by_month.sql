-- cancellation_rate_by_month: final select over the warehouse views.
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY invoice_no, stock_code, product_description, quantity,
                         invoice_ts, unit_price, customer_id, country
            ORDER BY _loaded_at, _source_file, source_sheet) AS rn
        FROM typed) WHERE rn = 1),
lines AS (
    SELECT * FROM dedup
    WHERE invoice_no IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
      AND invoice_ts >= TIMESTAMP '2000-01-01 00:00:00')
SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS cancelled_lines,
       CAST(coalesce(sum(abs(quantity * unit_price)) FILTER (WHERE starts_with(invoice_no, 'C')), 0) AS DECIMAL(24, 4)) AS cancelled_value,
       CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS DOUBLE) / count(*) AS cancelled_share
FROM lines GROUP BY 1, 2 ORDER BY 1, 2
