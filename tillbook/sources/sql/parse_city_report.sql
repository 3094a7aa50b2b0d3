-- The city report lines of all old runs as typed rows.
SELECT run_id, root_dir, folder, file_name, line_no, fields[1] AS city,
       TRY_CAST(trunc(numbers[2]) AS BIGINT) AS total_transactions, numbers[3] AS city_revenue
FROM result_fields
WHERE folder IN ('city-analysis', 'city-revenue') AND len(fields) >= 2
  AND total_transactions IS NOT NULL AND city_revenue IS NOT NULL
