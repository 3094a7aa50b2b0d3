-- The customer documents that pass validation.
SELECT * FROM customer_docs WHERE id IS NOT NULL AND city IS NOT NULL AND age > 0 AND age < 120
