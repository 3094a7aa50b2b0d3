-- All buyers ranked by spend, showing how few of them bring most of the revenue.
SELECT customer_id, total::DOUBLE AS customer_total, row_number() OVER ranked AS position,
       sum(total) OVER ranked / sum(total) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(total) OVER ranked - total) < 80 * sum(total) OVER () THEN 'A'
            WHEN 100 * (sum(total) OVER ranked - total) < 95 * sum(total) OVER () THEN 'B'
            ELSE 'C' END AS tier
FROM (SELECT customer_id, sum(amount) AS total FROM valid_sales GROUP BY customer_id)
WINDOW ranked AS (ORDER BY total DESC, customer_id)
