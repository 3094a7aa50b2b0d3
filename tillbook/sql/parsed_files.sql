-- The JSON files, and the default files with a null file_id, each with its state and documents.
-- DuckDB tolerates trailing commas, NaN and Infinity, so the text outside strings is searched for them.
SELECT file_id, collection,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN regexp_full_match(body, '[ \t\r\n]*(\[[ \t\r\n]*\][ \t\r\n]*)?') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                 THEN 'malformed'
            WHEN list_distinct(json_type(body, '$[*]')) = ['OBJECT'] THEN 'ok'
            ELSE 'malformed' END AS state,
       CASE WHEN state = 'ok' THEN json_extract(body, '$[*]') END AS documents
FROM (SELECT * FROM json_files UNION ALL BY NAME SELECT * FROM default_files)
