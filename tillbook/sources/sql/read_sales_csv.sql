-- Every line of the sales CSV files as typed fields; what cannot be read is null.
SELECT * FROM csv_sales
