-- dim_customers: final select over the warehouse views.
SELECT * FROM d_customers
