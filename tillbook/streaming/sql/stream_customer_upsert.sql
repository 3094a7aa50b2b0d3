-- Apply the customer inbox, out of order and with retries, to a table of each id's latest document.
SELECT id, name, email, city, age, oid
FROM merged_customers
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, oid DESC) = 1
