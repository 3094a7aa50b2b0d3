-- Each customer line as typed fields.
SELECT file_id, line_no, texts[1] AS id, texts[2] AS name, texts[3] AS email, texts[4] AS city,
       TRY_CAST(trunc(numbers[5]) AS INTEGER) AS age
FROM csv_fields
WHERE collection = 'customers'
