-- The stored product report after a refresh from the inbox, with the sales that the refresh added.
SELECT product, count(*) AS total_sales, count(*) FILTER (from_inbox) AS added_sales,
       sum(quantity)::BIGINT AS total_quantity, avg(exact_price) AS avg_price, sum(amount)::DOUBLE AS total_revenue
FROM merged_sales
GROUP BY product
