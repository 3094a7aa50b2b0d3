-- Stage both collections as CSV files for the validating job, setting aside what it would misread.
SELECT 'sales' AS collection, nullif(id, '') AS id, nullif(product, '') AS product, quantity,
       CASE WHEN isfinite(price) THEN price END AS price, nullif(date, '') AS date,
       nullif(customer_id, '') AS customer_id
FROM sale_docs
WHERE NOT regexp_matches(concat(id, product, date, customer_id), '[,\r\n]')
UNION ALL BY NAME
SELECT 'customers' AS collection, nullif(id, '') AS id, nullif(name, '') AS name, nullif(email, '') AS email,
       nullif(city, '') AS city, age
FROM customer_docs
WHERE NOT regexp_matches(concat(id, name, email, city), '[,\r\n]')
