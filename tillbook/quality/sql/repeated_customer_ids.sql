-- Customer ids held by several documents, and how much they inflate the city report.
SELECT id, doc_count, city_count, coalesce(purchase_count, 0) AS sale_count,
       sale_count * (doc_count - 1) AS extra_transactions,
       coalesce(customer_total, 0) * (doc_count - 1) AS extra_revenue
FROM (SELECT id, count(*) AS doc_count, count(DISTINCT city) AS city_count FROM customer_docs GROUP BY id)
LEFT JOIN raw_customers ON customer_id = id
WHERE id IS NOT NULL AND doc_count > 1
