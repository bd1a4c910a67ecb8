-- staging_dedup: final select over the warehouse views.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_no, stock_code, product_description, quantity,
                     invoice_ts, unit_price, customer_id, country
        ORDER BY _loaded_at, _source_file, source_sheet) AS rn
    FROM typed) WHERE rn = 1
