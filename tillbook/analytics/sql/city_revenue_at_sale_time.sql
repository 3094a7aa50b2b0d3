-- Revenue by the city where each buyer lived on the day of the sale.
SELECT city, count(*) AS total_transactions, sum(amount)::DOUBLE AS city_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT city, amount, customer_id
      FROM dated_sales s LEFT JOIN customer_docs c ON s.customer_id = c.id AND c.created_at::DATE <= s.day
      QUALIFY row_number() OVER (PARTITION BY s.oid ORDER BY c.created_at DESC, c.oid DESC) = 1)
GROUP BY city
