-- Give each email to its earliest customer document, and write accepted and rejected documents apart.
SELECT oid, id, email, oid = first_value(oid) OVER rivals AS accepted, first_value(oid) OVER rivals AS holder_oid
FROM customer_docs
WINDOW rivals AS (PARTITION BY email ORDER BY created_at, oid)
