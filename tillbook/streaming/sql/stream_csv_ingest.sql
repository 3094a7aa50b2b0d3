-- Load the sales CSV lines as they land, quarantining the invalid ones.
SELECT *, (quantity * CAST(CAST(price AS VARCHAR) AS DECIMAL(27, 12)))::DOUBLE AS total_amount
FROM csv_sales
WHERE product IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0 AND price > 0
