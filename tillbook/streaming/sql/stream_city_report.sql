-- Keep the city report, with exact distinct buyers, current as sales arrive.
SELECT * FROM raw_cities
