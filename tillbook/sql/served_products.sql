-- The dashboard's product report. A half cent above an even cent rounds down; round() handles the rest.
SELECT product, total_sales, total_quantity,
       sign(units) * ((2 * abs(units) + cent) // (2 * cent) - (2 * abs(units) % (4 * cent) = cent)::INTEGER) / 100
            AS avg_price,
       CASE WHEN abs(revenue) % 0.02 = 0.005 THEN trunc(revenue, 2) ELSE round(revenue, 2) END AS total_revenue,
       row_number() OVER (ORDER BY total_revenue DESC, product NULLS LAST)::INTEGER AS position
FROM (SELECT product, count(*) AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
             coalesce(sum(amount), 0) AS revenue,
             sum(replace(exact_price::VARCHAR, '.', '')::HUGEINT) AS units,
             count(exact_price) * 10000000000::HUGEINT AS cent
      FROM priced_sales
      GROUP BY product)
