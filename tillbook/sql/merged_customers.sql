-- The stored customers plus each new inbox document once.
SELECT *, false AS from_inbox FROM customer_docs
UNION ALL
SELECT DISTINCT *, true FROM customer_inbox WHERE oid NOT IN (SELECT oid FROM customer_docs)
