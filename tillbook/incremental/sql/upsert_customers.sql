-- One current record per customer id after merging the inbox; a missing field erases no known value.
SELECT id,
       any_value(name ORDER BY created_at DESC, oid DESC) AS name,
       any_value(email ORDER BY created_at DESC, oid DESC) AS email,
       any_value(city ORDER BY created_at DESC, oid DESC) AS city,
       any_value(age ORDER BY created_at DESC, oid DESC) AS age,
       count(*) AS doc_count,
       CASE WHEN bool_and(from_inbox) THEN 'inserted' WHEN bool_or(from_inbox) THEN 'updated' ELSE 'kept' END AS action
FROM merged_customers
WHERE id IS NOT NULL
GROUP BY id
