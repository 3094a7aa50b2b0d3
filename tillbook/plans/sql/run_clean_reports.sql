-- Land the CSV lines as files and run the validating job: products, cities and the top ten customers.
SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM clean_report_rows
