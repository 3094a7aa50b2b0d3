-- Pairs of products that the same customers buy, and how much more often than by chance.
WITH purchases AS (
    SELECT customer_id, product, count(*) OVER (PARTITION BY product) AS buyers
    FROM valid_sales GROUP BY customer_id, product
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS common_buyers, a.buyers AS buyers_a,
       b.buyers AS buyers_b, count(*) * (SELECT count(DISTINCT customer_id) FROM purchases) / (a.buyers * b.buyers)
            AS lift
FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product < b.product
GROUP BY a.product, b.product, a.buyers, b.buyers
HAVING count(*) >= 3
