-- Customers who are counted in the summary but appear in no sale.
SELECT id, name, email, city, age, (SELECT min(created_at)::DATE FROM customer_docs d WHERE d.id = c.id) AS known_since
FROM latest_customers c ANTI JOIN sale_docs s ON s.customer_id = c.id
