-- Every buyer scored from 1 to 5 on recency, frequency and spend.
SELECT customer_id, recency_days, purchase_count, total::DOUBLE AS customer_total,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (SELECT customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days, count(*) AS purchase_count,
             sum(amount) AS total
      FROM dated_sales GROUP BY customer_id)
