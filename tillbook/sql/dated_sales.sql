-- The valid sales with a real date, and its month.
SELECT *, left(date, 7) AS month FROM valid_sales WHERE day IS NOT NULL
