-- staging_rejects: final select over the warehouse views.
SELECT r.*, CASE
        WHEN t.invoice_no IS NULL THEN 'missing_invoice_no'
        WHEN t.stock_code IS NULL THEN 'missing_stock_code'
        WHEN t.product_description IS NULL THEN 'missing_description'
        WHEN t.quantity IS NULL THEN 'bad_quantity'
        WHEN t.invoice_ts IS NULL THEN 'bad_invoice_ts'
        WHEN t.unit_price IS NULL THEN 'bad_unit_price'
        WHEN t.customer_id IS NULL THEN 'missing_customer_id'
        WHEN t.country IS NULL THEN 'missing_country'
        WHEN t.quantity <= 0 THEN 'non_positive_quantity'
        WHEN t.unit_price <= 0 THEN 'non_positive_price'
        WHEN t.invoice_ts < TIMESTAMP '2000-01-01 00:00:00' THEN 'before_2000'
    END AS reason
FROM invoice_rows r POSITIONAL JOIN typed t
WHERE reason IS NOT NULL
