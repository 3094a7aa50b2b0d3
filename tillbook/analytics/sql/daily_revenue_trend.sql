-- The key figures day by day, with running revenue and trailing revenue and buyers.
WITH days AS (
    SELECT day, count(*) AS sale_count, sum(amount) AS amount, count(DISTINCT customer_id) AS buyers
    FROM dated_sales GROUP BY day
)
SELECT day, sale_count, amount::DOUBLE AS revenue, buyers,
       (SELECT sum(amount) FROM days e WHERE e.day <= d.day)::DOUBLE AS running_revenue,
       (SELECT sum(amount) FROM days e WHERE e.day BETWEEN d.day - 6 AND d.day)::DOUBLE AS revenue_7d,
       (SELECT count(DISTINCT customer_id) FROM dated_sales s WHERE s.day BETWEEN d.day - 29 AND d.day) AS buyers_30d
FROM days d
