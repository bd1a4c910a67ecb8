-- Common table expressions that define the direct build over the typed table
-- sheet_rows, in DuckDB SQL. Query files marked "views: direct" select from these.
direct_clean AS (
    SELECT invoice_no, stock_code, product_description, quantity, invoice_ts, unit_price,
           CAST(trunc(customer_id) AS INTEGER) AS customer_id, country, source_sheet,
           CAST(_loaded_at AS TIMESTAMP) AS _loaded_at, _source_file
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY invoice_no, stock_code, product_description, quantity,
                         invoice_ts, unit_price, customer_id, country
            ORDER BY _loaded_at, _source_file, source_sheet) AS rn
        FROM sheet_rows
        WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND product_description IS NOT NULL
          AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND unit_price IS NOT NULL
          AND customer_id IS NOT NULL AND country IS NOT NULL
          AND quantity > 0 AND unit_price > 0 AND invoice_ts >= TIMESTAMP '2000-01-01 00:00:00'
    ) WHERE rn = 1
),
direct_d_dates AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
           d AS full_date,
           CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
           CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
           CAST(weekofyear(d) AS SMALLINT) AS week,
           CAST(:loaded_at AS TIMESTAMP) AS _loaded_at, 'calendar' AS _source_file
    FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
          FROM (SELECT CAST(min(invoice_ts) AS DATE) AS lo, CAST(max(invoice_ts) AS DATE) AS hi FROM direct_clean)
          WHERE lo IS NOT NULL)
),
direct_d_customers AS (
    SELECT customer_id, country AS country_name, CAST(min(invoice_ts) AS DATE) AS first_invoice_date,
           min(_loaded_at) AS _loaded_at, min(_source_file) AS _source_file
    FROM direct_clean GROUP BY customer_id, country
),
direct_d_products AS (
    SELECT CAST(row_number() OVER (ORDER BY invoice_ts, stock_code) AS INTEGER) AS product_id,
           stock_code, product_description, _loaded_at, _source_file
    FROM (SELECT *, row_number() OVER (PARTITION BY stock_code
                                       ORDER BY invoice_ts DESC, product_description, _loaded_at, _source_file) AS rn
          FROM direct_clean)
    WHERE rn = 1
),
direct_f_transactions AS (
    SELECT CAST(row_number() OVER (ORDER BY c.invoice_no, c.stock_code, c.product_description, c.quantity,
                                            c.invoice_ts, c.unit_price, c.customer_id, c.country) AS BIGINT) AS transaction_id,
           c.invoice_no, c.customer_id, p.product_id,
           CAST(year(c.invoice_ts) * 10000 + month(c.invoice_ts) * 100 + day(c.invoice_ts) AS INTEGER) AS date_id,
           c.quantity, c.unit_price, CAST(c.quantity * c.unit_price AS DOUBLE) AS revenue, c._loaded_at, c._source_file
    FROM direct_clean c JOIN direct_d_products p ON p.stock_code = c.stock_code
)
