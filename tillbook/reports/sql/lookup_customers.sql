-- Each sale with a description of its nested list of customer documents, which may be empty.
SELECT s.oid AS sale_oid, customer_id, count(c.oid)::INTEGER AS match_count,
       coalesce(string_agg(c.oid, ',' ORDER BY c.oid), '') AS customer_oids, first(city ORDER BY c.oid) AS first_city
FROM sale_docs s LEFT JOIN customer_docs c ON s.customer_id IS NOT DISTINCT FROM c.id
GROUP BY ALL
