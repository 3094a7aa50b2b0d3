-- Turn the sales inbox, with its retries, into a table that holds each document once.
SELECT DISTINCT oid, id, product, quantity, price, date, customer_id FROM sale_inbox
