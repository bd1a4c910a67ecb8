-- top_products_per_month: final select over the warehouse views.
SELECT * FROM (
    SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
           CAST(row_number() OVER (PARTITION BY d.year, d.month ORDER BY sum(f.revenue) DESC, f.product_id) AS INTEGER) AS product_rank,
           f.product_id, p.stock_code, CAST(sum(f.revenue) AS DECIMAL(24, 4)) AS revenue,
           CAST(sum(f.quantity) AS BIGINT) AS units
    FROM f_transactions f JOIN d_dates d ON d.date_id = f.date_id JOIN d_products p ON p.product_id = f.product_id
    GROUP BY d.year, d.month, f.product_id, p.stock_code)
WHERE product_rank <= 5 ORDER BY 1, 2, 3
