-- The latest document of each customer id.
SELECT * FROM customer_docs
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, oid DESC) = 1
