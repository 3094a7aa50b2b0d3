-- The CSV sales against the sales collection, id by id; the two report jobs read different copies.
WITH both_sides AS (
    SELECT true AS in_csv, id, product, quantity, price, date, customer_id FROM csv_sales WHERE id <> 'id'
    UNION ALL
    SELECT false, id, nullif(product, ''), quantity, CASE WHEN isfinite(price) THEN price END, nullif(date, ''),
           nullif(customer_id, '')
    FROM sale_docs WHERE id <> ''
), contents AS (
    SELECT in_csv, id, row(product, quantity, price, date, customer_id) AS content FROM both_sides
)
SELECT id, count(*) FILTER (in_csv) AS csv_count, count(*) FILTER (NOT in_csv) AS store_count,
       CASE WHEN store_count = 0 THEN 'csv_only'
            WHEN csv_count = 0 THEN 'store_only'
            WHEN count(DISTINCT row(in_csv, content)) = 2 * count(DISTINCT content) THEN 'same'
            ELSE 'different' END AS status
FROM contents
GROUP BY id
