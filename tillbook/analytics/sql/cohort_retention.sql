-- How many of each month's first-time buyers come back in later months, and what they spend.
WITH joined AS (
    SELECT customer_id, min(month) AS cohort, min(day) AS first_day,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM dated_sales GROUP BY customer_id
)
SELECT cohort, date_diff('month', first_day, day)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(amount)::DOUBLE AS revenue
FROM dated_sales JOIN joined USING (customer_id)
GROUP BY cohort, months_since, cohort_size
