-- The unrounded product report over all sales.
SELECT * FROM raw_products
