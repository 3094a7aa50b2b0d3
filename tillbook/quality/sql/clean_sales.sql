-- Write the valid sales with their totals, quarantine the others with a reason, and return both.
SELECT oid, id, product, quantity, price, date, customer_id,
       CASE WHEN is_valid THEN amount::DOUBLE END AS total_amount,
       CASE WHEN exact_price IS NULL OR price <= 0 THEN 'price'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
            WHEN product IS NULL THEN 'product'
            WHEN customer_id IS NULL THEN 'customer_id' END AS reject_reason
FROM priced_sales
