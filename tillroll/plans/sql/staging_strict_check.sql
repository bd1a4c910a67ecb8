-- staging_strict_check: final select over the warehouse views.
SELECT column_name, CAST(failures AS BIGINT) AS failures FROM (
    SELECT 'quantity' AS column_name,
           count(*) FILTER (WHERE regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
                             AND TRY_CAST(trim(quantity, ' ') AS INTEGER) IS NULL) AS failures FROM invoice_rows
    UNION ALL
    SELECT 'unit_price', count(*) FILTER (WHERE regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?')
                             AND TRY_CAST(trim(price, ' ') AS DECIMAL(12, 4)) IS NULL) FROM invoice_rows
    UNION ALL
    SELECT 'customer_id', count(*) FILTER (WHERE regexp_full_match(trim(customer_id, ' '), '[0-9]+(\.0)?')
                             AND TRY_CAST(regexp_replace(trim(customer_id, ' '), '\.0$', '') AS INTEGER) IS NULL) FROM invoice_rows
    UNION ALL
    SELECT 'invoice_ts', count(*) FILTER (WHERE nullif(trim(invoice_date, ' '), '') IS NOT NULL AND invoice_ts IS NULL)
    FROM (SELECT r.invoice_date, t.invoice_ts FROM invoice_rows r POSITIONAL JOIN typed t))
