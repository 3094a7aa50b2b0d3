-- Sales that were sent again or corrected, and the revenue that is counted twice because of it.
SELECT id, count(*) AS doc_count, count(DISTINCT row(product, quantity, price, date, customer_id)) AS variant_count,
       last(oid ORDER BY created_at, oid) AS latest_oid,
       (coalesce(sum(amount), 0) - coalesce(last(amount ORDER BY created_at, oid), 0))::DOUBLE AS extra_revenue
FROM priced_sales
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
