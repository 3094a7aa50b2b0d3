-- The dashboard's two panels, computed live: the five best products and all cities.
SELECT 'products' AS panel, position, product AS label, total_sales AS sale_count,
       total_revenue::DECIMAL(38, 2) || '€' AS revenue_text
FROM served_products
WHERE position <= 5
UNION ALL
SELECT 'cities', position, city, total_transactions, city_revenue::DECIMAL(38, 2) || '€' FROM served_cities
