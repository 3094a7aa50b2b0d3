-- The five biggest spenders, with and without validation.
SELECT profile,
       row_number() OVER (PARTITION BY profile ORDER BY customer_total DESC NULLS LAST,
            customer_id NULLS LAST)::INTEGER AS position,
       customer_id, purchase_count, customer_total
FROM (SELECT 'clean' AS profile, customer_id, count(id) AS purchase_count, sum(amount)::DOUBLE AS customer_total
      FROM valid_sales GROUP BY customer_id
      UNION ALL SELECT 'raw', * FROM raw_customers)
QUALIFY position <= 5
