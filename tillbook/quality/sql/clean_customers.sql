-- Write the valid customers, quarantine the others with a reason, and return both.
SELECT oid, id, name, email, city, age,
       CASE WHEN age IS NULL OR age <= 0 OR age >= 120 THEN 'age'
            WHEN city IS NULL THEN 'city'
            WHEN id IS NULL THEN 'id' END AS reject_reason
FROM customer_docs
