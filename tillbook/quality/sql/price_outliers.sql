-- Sales that pass validation with a price far from their product's median.
WITH medians AS (
    SELECT product, quantile_disc(exact_price, 0.5) - quantile_disc(-exact_price, 0.5) AS twice_median
    FROM valid_sales GROUP BY product
)
SELECT oid, id, product, price, twice_median / 2 AS median_price,
       CASE WHEN 2 * exact_price > 5 * twice_median THEN 'high' WHEN 10 * exact_price < twice_median
            THEN 'low' END AS direction
FROM valid_sales JOIN medians USING (product)
WHERE direction IS NOT NULL
