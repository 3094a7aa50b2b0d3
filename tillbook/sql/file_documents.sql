-- One row per document of a usable file.
SELECT file_id, collection, generate_subscripts(documents, 1)::INTEGER AS position, unnest(documents) AS document
FROM parsed_files
