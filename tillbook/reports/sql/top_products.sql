-- The five best products under each of the three rule sets.
SELECT profile,
       row_number() OVER (PARTITION BY profile ORDER BY total_revenue DESC NULLS LAST, product NULLS LAST)::INTEGER
            AS position,
       product, total_sales, total_revenue
FROM (SELECT 'clean' AS profile, product, count(id) AS total_sales, sum(amount)::DOUBLE AS total_revenue
      FROM valid_sales GROUP BY product
      UNION ALL SELECT 'raw', product, total_sales, total_revenue FROM raw_products
      UNION ALL SELECT 'served', product, total_sales, total_revenue::DOUBLE FROM served_products)
QUALIFY position <= 5
