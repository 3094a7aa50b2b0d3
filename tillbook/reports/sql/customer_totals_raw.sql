-- Purchases and spend of every customer id, over all sales.
SELECT * FROM raw_customers
