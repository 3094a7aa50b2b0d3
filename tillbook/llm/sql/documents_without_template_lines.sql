-- Each text less the lines whose template is found in five different texts.
WITH lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS tokens,
           list_transform(tokens, lambda token: if(regexp_matches(token, '[0-9@]|://'), '<*>', token)) AS masked,
           (len(tokens), masked[:2]) AS leaf
    FROM (
        SELECT doc_id, md5(text) AS content, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS number
        FROM documents
    )
), fields AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY leaf, place, shape) AS n_documents
    FROM (
        SELECT doc_id, number, content, leaf,
               unnest(tokens) AS token, unnest(masked) AS shape, generate_subscripts(tokens, 1) AS place
        FROM lines
    )
), supports AS (
    -- The number of texts reached by 60% of a line's tokens, and by one of its words.
    SELECT doc_id, number,
           least(list(n_documents ORDER BY n_documents DESC)[ceil(0.6 * count(*))::INTEGER],
                 coalesce(max(n_documents) FILTER (token = shape), 0)) AS support
    FROM fields
    GROUP BY doc_id, number
), dropped AS (
    SELECT doc_id, number,
           string_agg(CASE WHEN support < 5 THEN token
                           WHEN n_documents >= greatest(5, support / 4) THEN shape
                           ELSE '<*>' END, ' ' ORDER BY place) AS template
    FROM fields JOIN supports USING (doc_id, number)
    GROUP BY doc_id, number, content
    QUALIFY count(DISTINCT content) OVER (PARTITION BY template) >= 5
)
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (template IS NULL), ''),
          NULL) AS text,
       count(template) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN dropped USING (doc_id, number)
GROUP BY doc_id
