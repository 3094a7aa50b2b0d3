-- Keep revenue per product and day current, with very late sales counted apart.
SELECT product, day,
       count(*) FILTER (NOT is_late) AS sale_count, coalesce(sum(amount) FILTER (NOT is_late), 0)::DOUBLE AS revenue,
       count(*) FILTER (is_late) AS late_count, coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM (SELECT *, created_at::DATE - day > 7 AS is_late FROM dated_sales)
GROUP BY product, day
