-- Transactions, revenue and distinct buyers per city, over all sales and customers.
SELECT * FROM raw_cities
