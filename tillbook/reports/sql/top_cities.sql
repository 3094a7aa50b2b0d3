-- The ten best cities after validation and the twenty best without.
SELECT profile,
       row_number() OVER (PARTITION BY profile ORDER BY city_revenue DESC NULLS LAST, city NULLS LAST)::INTEGER
            AS position,
       city, total_transactions, city_revenue
FROM (SELECT 'clean' AS profile, city, count(s.id) AS total_transactions, sum(amount)::DOUBLE AS city_revenue
      FROM valid_sales s JOIN valid_customers c ON s.customer_id = c.id GROUP BY city
      UNION ALL SELECT 'raw', city, total_transactions, city_revenue FROM raw_cities)
QUALIFY position <= CASE profile WHEN 'clean' THEN 10 ELSE 20 END
