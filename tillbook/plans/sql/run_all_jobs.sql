-- Import the collections, land the CSV files, run both report jobs and total each of the seven outputs.
WITH sold AS (
    SELECT *, quantity * CAST(CAST(price AS VARCHAR) AS DECIMAL(27, 12)) AS amount
    FROM typed_documents WHERE collection = 'sales' AND file_id IS NOT NULL
), known AS (
    SELECT * FROM typed_documents WHERE collection = 'customers' AND file_id IS NOT NULL
), report_rows AS (
    SELECT 'clean ' || report AS report, sale_count, revenue FROM clean_report_rows
    UNION ALL SELECT 'raw product', count(*), sum(amount) FROM sold GROUP BY product
    UNION ALL SELECT 'raw city', count(*), sum(amount) FROM sold s JOIN known c ON s.customer_id = c.id GROUP BY c.city
    UNION ALL SELECT 'raw customer', count(*), sum(amount) FROM sold GROUP BY customer_id
), outputs (output, report) AS (
    VALUES ('clean/product-analysis', 'clean product'), ('clean/city-revenue', 'clean city'),
           ('clean/top-customers', 'clean customer'), ('raw/product-analysis', 'raw product'),
           ('raw/city-analysis', 'raw city'), ('raw/customer-analysis', 'raw customer'),
           ('store/product_analysis', 'raw product')
)
SELECT output, count(sale_count) AS row_count, coalesce(sum(sale_count), 0)::BIGINT AS sale_count,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM outputs LEFT JOIN report_rows USING (report)
GROUP BY output
