-- Nulls, blanks, distinct values and ranges of every field of both collections.
WITH fields AS (
    SELECT 'sales' AS collection, unnest(['id', 'product', 'quantity', 'price', 'date', 'customer_id']) AS field
    UNION ALL SELECT 'customers', unnest(['id', 'name', 'email', 'city', 'age'])
), cells AS (
    SELECT 'sales' AS collection, unnest(['quantity', 'price', 'id', 'product', 'date', 'customer_id']) AS field,
           unnest([quantity, CASE WHEN isfinite(price) THEN price END]) AS number,
           unnest([NULL, NULL, id, product, date, customer_id]) AS text
    FROM sale_docs
    UNION ALL
    SELECT 'customers', unnest(['age', 'id', 'name', 'email', 'city']), unnest([age]),
           unnest([NULL, id, name, email, city])
    FROM customer_docs
), counted AS (
    SELECT collection, field, number, text, coalesce(number, length(text)) AS size,
           count(*) AS n FROM cells GROUP BY ALL
)
SELECT collection, field,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (size IS NULL), 0)::BIGINT AS null_count,
       count(size) AS distinct_count,
       coalesce(max(n) FILTER (size IS NOT NULL), 0) AS top_count,
       coalesce(sum(n) FILTER (regexp_full_match(text, '[\t-\r\x{85}\pZ]*')), 0)::BIGINT AS blank_count,
       min(size) AS min_value,
       max(size) AS max_value
FROM fields LEFT JOIN counted USING (collection, field)
GROUP BY collection, field
