-- The lines of both CSV tables, split into texts and, where a text is a finite decimal, numbers.
SELECT *,
       [nullif(field, '') FOR field IN string_split(line, ',')] AS texts,
       [CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(field AS DOUBLE))
             THEN TRY_CAST(field AS DOUBLE) END
        FOR field IN string_split(line, ',')] AS numbers
FROM (SELECT 'sales' AS collection, * FROM sales_csv UNION ALL SELECT 'customers', * FROM customers_csv)
