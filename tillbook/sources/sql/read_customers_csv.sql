-- Every line of the customer CSV files as typed fields; what cannot be read is null.
SELECT * FROM csv_customers
