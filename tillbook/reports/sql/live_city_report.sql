-- The city report as the dashboard computes it on demand: in whole cents and ranked.
SELECT * REPLACE (city_revenue::DOUBLE AS city_revenue) FROM served_cities
