-- Each sale with its line total and the details of each matching customer document.
SELECT s.oid AS sale_oid, c.oid AS customer_oid, s.id AS sale_id, product, date, customer_id,
       amount::DOUBLE AS total_amount, name, email, city, age
FROM priced_sales s JOIN customer_docs c ON s.customer_id = c.id
