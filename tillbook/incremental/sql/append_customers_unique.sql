-- What becomes of each waiting customer under the rule of one customer per email.
SELECT oid, id, email,
       CASE WHEN is_stored THEN 'already_stored'
            WHEN EXISTS (SELECT 1 FROM customer_docs c WHERE c.email IS NOT DISTINCT FROM waiting.email)
                 THEN 'email_taken'
            WHEN row_number() OVER (PARTITION BY is_stored, email ORDER BY created_at, oid) > 1 THEN 'email_repeated'
            ELSE 'inserted' END AS outcome
FROM (SELECT DISTINCT *, oid IN (SELECT oid FROM customer_docs) AS is_stored FROM customer_inbox) waiting
