-- The product report lines of all old runs as typed rows.
SELECT run_id, root_dir, file_name, line_no, fields[1] AS product,
       TRY_CAST(trunc(numbers[2]) AS BIGINT) AS total_sales, TRY_CAST(trunc(numbers[3]) AS BIGINT) AS total_quantity,
       numbers[4] AS avg_price, numbers[5] AS total_revenue
FROM result_fields
WHERE folder = 'product-analysis' AND len(fields) >= 4
  AND total_sales IS NOT NULL AND total_quantity IS NOT NULL AND avg_price IS NOT NULL AND total_revenue IS NOT NULL
