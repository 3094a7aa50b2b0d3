-- The product report as the dashboard computes it on demand: in whole cents and ranked.
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM served_products
