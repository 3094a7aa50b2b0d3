-- Customers, buyers, revenue and the best product by ten-year age band.
WITH pairs AS (
    SELECT age // 10 * 10 AS age_band, c.id, customer_id, product, amount
    FROM latest_customers c LEFT JOIN valid_sales s ON s.customer_id = c.id
    WHERE city IS NOT NULL AND age > 0 AND age < 120
)
SELECT age_band, count(DISTINCT id) AS customer_count, count(DISTINCT customer_id) AS buyer_count,
       count(amount) AS sale_count, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       (SELECT product FROM pairs b WHERE b.age_band = p.age_band
        GROUP BY product ORDER BY sum(amount) DESC NULLS LAST, product LIMIT 1) AS top_product
FROM pairs p
GROUP BY age_band
