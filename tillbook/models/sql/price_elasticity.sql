-- How the quantity per sale of each product responds to its price.
SELECT product, sale_count, price_count,
       CASE WHEN sale_count >= 10 AND price_count >= 2 THEN if(abs(slope) < 1e-9, 0, slope) END AS elasticity,
       CASE WHEN sale_count >= 10 AND price_count >= 2 THEN if(abs(level) < 1e-9, 0, level) END AS intercept
FROM (SELECT product, count(*) AS sale_count, count(DISTINCT price) AS price_count,
             regr_slope(ln(quantity), ln(price)) AS slope, regr_intercept(ln(quantity), ln(price)) AS level
      FROM valid_sales GROUP BY product)
