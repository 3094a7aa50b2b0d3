-- Each sales line as typed fields.
SELECT file_id, line_no, texts[1] AS id, texts[2] AS product, TRY_CAST(trunc(numbers[3]) AS INTEGER) AS quantity,
       numbers[4] AS price, texts[5] AS date, texts[6] AS customer_id
FROM csv_fields
WHERE collection = 'sales'
