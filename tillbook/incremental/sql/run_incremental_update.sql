-- The three reports of each id's latest documents, before and after both inboxes.
WITH sold AS (
    SELECT * FROM (SELECT *, unnest(if(from_inbox, [true], [false, true])) AS updated FROM merged_sales)
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY updated, id ORDER BY created_at DESC, oid DESC) = 1
), homes AS (
    SELECT * FROM (SELECT *, unnest(if(from_inbox, [true], [false, true])) AS updated FROM merged_customers)
    QUALIFY row_number() OVER (PARTITION BY updated, id ORDER BY created_at DESC, oid DESC) = 1
)
SELECT report, name,
       count(*) FILTER (NOT updated) AS previous_sale_count,
       coalesce(sum(amount) FILTER (NOT updated), 0)::DOUBLE AS previous_revenue,
       count(*) FILTER (updated) AS sale_count,
       coalesce(sum(amount) FILTER (updated), 0)::DOUBLE AS revenue
FROM (SELECT 'product' AS report, product AS name, updated, amount FROM sold
      UNION ALL SELECT 'customer', customer_id, updated, amount FROM sold
      UNION ALL
      SELECT 'city', city, s.updated, amount FROM sold s JOIN homes h ON s.customer_id = h.id AND s.updated = h.updated)
GROUP BY report, name
