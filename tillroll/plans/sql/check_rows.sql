-- check_rows: final select over the warehouse views.
SELECT 'staging_typed' AS table_name, constraint_name, 'check' AS kind, CAST(violations AS BIGINT) AS violations FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE NOT (quantity > 0)) AS quantity_positive,
                    count(*) FILTER (WHERE NOT (unit_price > 0)) AS unit_price_positive,
                    count(*) FILTER (WHERE NOT (invoice_ts >= TIMESTAMP '2000-01-01 00:00:00')) AS invoice_ts_range
             FROM typed)
    ON COLUMNS(*) INTO NAME constraint_name VALUE violations)
