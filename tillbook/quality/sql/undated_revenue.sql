-- The valid revenue that monthly figures miss because of badly written dates, by its likely month.
WITH reread AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([T ]\d\d:\d\d(:\d\d)?)? *')
                THEN try_strptime(left(trim(date), 10), ['%Y-%m-%d', '%d/%m/%Y']) END AS likely_day
    FROM valid_sales
)
SELECT CASE WHEN year(likely_day) > 0 THEN strftime(likely_day, '%Y-%m') ELSE 'unknown' END AS month,
       count(day) AS dated_sales, coalesce(sum(amount) FILTER (day IS NOT NULL), 0)::DOUBLE AS dated_revenue,
       count(*) - count(day) AS missed_sales, coalesce(sum(amount) FILTER (day IS NULL), 0)::DOUBLE AS missed_revenue
FROM reread
GROUP BY ALL
