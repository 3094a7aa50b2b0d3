-- For each old run and report, the lines of the best result location that holds any text.
SELECT *
FROM (SELECT run_id,
             CASE WHEN folder = 'product-analysis' THEN 'product'
                  WHEN folder IN ('city-analysis', 'city-revenue') THEN 'city' END AS report,
             CASE WHEN root_dir = 'raw-output' AND ends_with(file_name, '.csv') THEN 1
                  WHEN root_dir = 'raw-output' AND starts_with(file_name, 'part-') THEN 2
                  WHEN root_dir = 'clean-output' AND starts_with(file_name, 'part-r-') THEN 3
                  WHEN root_dir = 'clean-output' AND starts_with(file_name, 'part-m-') THEN 4 END AS candidate,
             folder, file_name, line_no, line
      FROM result_fields
      WHERE fields <> [''])
WHERE report IS NOT NULL
QUALIFY candidate = min(candidate) OVER (PARTITION BY run_id, report)
