-- check_unique: final select over the direct build views.
-- views: direct
SELECT 'f_transactions' AS table_name, 'invoice_no,product_id,quantity,unit_price' AS constraint_name,
       'unique' AS kind, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT count(*) OVER (PARTITION BY invoice_no, product_id, quantity, unit_price) AS n
      FROM direct_f_transactions
      WHERE invoice_no IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL)
