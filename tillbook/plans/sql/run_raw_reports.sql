-- Run the unvalidated job: all products, cities and customers.
SELECT 'product' AS report, product AS name, total_sales AS sale_count, total_quantity, avg_price,
       total_revenue AS revenue, NULL AS unique_customers
FROM raw_products
UNION ALL SELECT 'city', city, total_transactions, NULL, NULL, city_revenue, unique_customers FROM raw_cities
UNION ALL SELECT 'customer', customer_id, purchase_count, NULL, NULL, customer_total, NULL FROM raw_customers
