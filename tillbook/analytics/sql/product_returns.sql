-- Units and money that come back for each product, against what was sold.
SELECT product,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       coalesce(sum(amount) FILTER (quantity > 0), 0)::DOUBLE AS gross_revenue,
       coalesce(-sum(amount) FILTER (quantity < 0), 0)::DOUBLE AS refunds,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM priced_sales
WHERE product IS NOT NULL AND quantity <> 0 AND exact_price > 0
GROUP BY product
