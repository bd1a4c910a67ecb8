-- check_not_null: final select over the warehouse views.
SELECT 'staging_typed' AS table_name, constraint_name, 'not_null' AS kind, CAST(violations AS BIGINT) AS violations FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE invoice_no IS NULL) AS invoice_no,
                    count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
                    count(*) FILTER (WHERE product_description IS NULL) AS product_description,
                    count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                    count(*) FILTER (WHERE invoice_ts IS NULL) AS invoice_ts,
                    count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
                    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                    count(*) FILTER (WHERE country IS NULL) AS country,
                    count(*) FILTER (WHERE _loaded_at IS NULL) AS _loaded_at,
                    count(*) FILTER (WHERE _source_file IS NULL) AS _source_file
             FROM typed)
    ON COLUMNS(*) INTO NAME constraint_name VALUE violations)
