SELECT * FROM silver_by_date
