-- Why the validated city report's revenue differs from the dashboard's total, step by step.
WITH pairs AS (
    SELECT amount, row_number() OVER (PARTITION BY s.oid) AS copy
    FROM valid_sales s JOIN valid_customers c ON s.customer_id = c.id
)
SELECT stage, sale_count, coalesce(revenue, 0)::DOUBLE AS revenue
FROM (SELECT 'all_sales' AS stage, count(*) AS sale_count, sum(amount) AS revenue FROM priced_sales
      UNION ALL SELECT 'invalid_sale', count(*), sum(amount) FROM priced_sales WHERE NOT is_valid
      UNION ALL SELECT 'unknown_customer', count(*), sum(amount)
                FROM valid_sales s ANTI JOIN customer_docs c ON s.customer_id = c.id
      UNION ALL SELECT 'invalid_customer', count(*), sum(amount)
                FROM valid_sales s SEMI JOIN customer_docs c ON s.customer_id = c.id
                                   ANTI JOIN valid_customers v ON s.customer_id = v.id
      UNION ALL SELECT 'repeated_customer', count(*), sum(amount) FROM pairs WHERE copy > 1
      UNION ALL SELECT 'city_report', count(*), sum(amount) FROM pairs)
