-- Each customer's visits: runs of valid sales with no pause of over 30 minutes.
SELECT *, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY visit_no))::INTEGER AS days_since_previous
FROM (SELECT customer_id, visit_no, min(created_at)::DATE AS day, count(*) AS sale_count,
             count(DISTINCT product) AS product_count, sum(amount)::DOUBLE AS basket_total
      FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY created_at) AS visit_no
            FROM (SELECT *, coalesce(created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
                                                  + INTERVAL 30 MINUTE, true) AS opens
                  FROM valid_sales))
      GROUP BY customer_id, visit_no)
