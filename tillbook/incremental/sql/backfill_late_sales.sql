-- Each month of the monthly sales table after adding late arrivals, and whether it changed.
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) >= DATE '0001-01-01'
            THEN left(date, 7) ELSE 'unknown' END AS month,
       count(*) AS sale_count, count(*) FILTER (from_inbox) AS added_count, bool_or(from_inbox) AS changed,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM merged_sales
GROUP BY ALL
