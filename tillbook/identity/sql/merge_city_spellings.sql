-- The city report with spellings that differ only in case, accents or white space as one city.
WITH keyed AS (
    SELECT id, city, trim(regexp_replace(lower(strip_accents(city)), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS city_key
    FROM customer_docs
), spellings AS (
    SELECT city_key, city, count(*) AS doc_count, sum(purchase_count) AS transactions, sum(customer_total) AS revenue
    FROM keyed LEFT JOIN raw_customers ON customer_id = id
    WHERE city_key <> ''
    GROUP BY ALL
)
SELECT city_key, first(city ORDER BY doc_count DESC, city) AS city, count(*) AS spelling_count,
       coalesce(sum(transactions), 0)::BIGINT AS total_transactions, coalesce(sum(revenue), 0) AS city_revenue
FROM spellings
GROUP BY city_key
