-- Each customer's cities as dated periods, stored and then extended with the inbox.
WITH days AS (
    SELECT id, city, created_at::DATE AS day
    FROM merged_customers
    WHERE id IS NOT NULL AND city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY created_at DESC, oid DESC) = 1
), moves AS (
    SELECT * FROM days QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY id ORDER BY day)
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version, city, day AS valid_from,
       lead(day) OVER in_order AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY id ORDER BY day)
