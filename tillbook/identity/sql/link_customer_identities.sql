-- Customer ids grouped through shared emails, over chains of any length, with each group's spend.
WITH RECURSIVE addresses AS (
    SELECT DISTINCT id, nullif(lower(trim(email, ' ')), '') AS email FROM customer_docs WHERE id IS NOT NULL
), reachable (id, member) AS (
    SELECT id, id FROM addresses
    UNION
    SELECT r.id, b.id FROM reachable r JOIN addresses a ON a.id = r.member JOIN addresses b ON a.email = b.email
)
SELECT id, min(member) AS group_id, count(*) AS group_size, coalesce(sum(customer_total), 0) AS group_total
FROM reachable LEFT JOIN raw_customers ON customer_id = member
GROUP BY id
