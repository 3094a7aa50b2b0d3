-- Keep the ten biggest spenders current as sales arrive.
SELECT row_number() OVER (ORDER BY sum(amount) DESC, customer_id)::INTEGER AS position, customer_id,
       count(id) AS purchase_count, sum(amount)::DOUBLE AS customer_total
FROM valid_sales
GROUP BY customer_id
QUALIFY position <= 10
