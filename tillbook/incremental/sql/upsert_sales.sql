-- The sales collection after merging new and corrected sales: one current document per sale id.
SELECT oid, id, product, quantity, price, date, customer_id,
       CASE WHEN NOT from_inbox THEN 'kept' WHEN id IN (SELECT id FROM sale_docs) THEN 'updated'
            ELSE 'inserted' END AS action
FROM merged_sales
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY created_at DESC, oid DESC) = 1
