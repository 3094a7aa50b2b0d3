-- How much of each month's revenue had been recorded by its end, a week later and a month later.
SELECT month, count(*) AS sale_count, sum(amount)::DOUBLE AS revenue,
       coalesce(sum(amount) FILTER (delay <= 0), 0) / sum(amount) AS share_after_0d,
       coalesce(sum(amount) FILTER (delay <= 7), 0) / sum(amount) AS share_after_7d,
       coalesce(sum(amount) FILTER (delay <= 30), 0) / sum(amount) AS share_after_30d,
       greatest(max(delay), 0)::INTEGER AS days_until_complete
FROM (SELECT *, created_at::DATE - last_day(day) AS delay FROM dated_sales)
GROUP BY month
