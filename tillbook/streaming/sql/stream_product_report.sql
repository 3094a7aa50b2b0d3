-- Keep the product report current as sales arrive.
SELECT * FROM raw_products
