-- The product report by month, with shares and growth.
WITH cells AS (
    SELECT product, month, year(day) * 12 + month(day) AS month_number, count(*) AS total_sales,
           sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_revenue
    FROM dated_sales GROUP BY ALL
)
SELECT c.product, c.month, c.total_sales, c.total_quantity, c.total_revenue,
       c.total_revenue / sum(c.total_revenue) OVER (PARTITION BY c.month) AS month_share,
       c.total_revenue / earlier.total_revenue AS growth_factor
FROM cells c LEFT JOIN cells earlier ON earlier.product = c.product AND earlier.month_number = c.month_number - 1
