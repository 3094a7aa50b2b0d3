-- The dashboard's city report, in which null ids match each other.
SELECT city, total_transactions,
       CASE WHEN abs(revenue) % 0.02 = 0.005 THEN trunc(revenue, 2) ELSE round(revenue, 2) END AS city_revenue,
       row_number() OVER (ORDER BY city_revenue DESC, city NULLS LAST)::INTEGER AS position
FROM (SELECT city, count(*) AS total_transactions, coalesce(sum(amount), 0) AS revenue
      FROM priced_sales s JOIN customer_docs c ON s.customer_id IS NOT DISTINCT FROM c.id
      GROUP BY city)
