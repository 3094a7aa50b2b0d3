-- The dashboard's summary.
SELECT count(*) AS total_sales,
       (SELECT count(*) FROM customer_docs) AS total_customers,
       coalesce(CASE WHEN abs(sum(amount)) % 0.02 = 0.005 THEN trunc(sum(amount), 2) ELSE round(sum(amount), 2) END,
                0)::DOUBLE AS total_revenue,
       CASE WHEN count(*) = 0 THEN 'N/A'
            ELSE (SELECT product FROM priced_sales GROUP BY product
                  ORDER BY coalesce(sum(amount), 0) DESC, product NULLS LAST LIMIT 1) END AS top_product_name
FROM priced_sales
