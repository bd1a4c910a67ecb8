-- mart_preview: final select over the warehouse views.
SELECT * FROM f_transactions ORDER BY transaction_id LIMIT 5
