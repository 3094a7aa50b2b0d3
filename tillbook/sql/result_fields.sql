-- Old result lines split into stripped fields, and those as numbers: 0 if empty, null if unreadable.
SELECT *,
       [CASE WHEN field = '' THEN 0
             WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(field AS DOUBLE))
             THEN TRY_CAST(field AS DOUBLE) END
        FOR field IN list_append(fields, '')] AS numbers
FROM (SELECT *,
             [regexp_replace(field, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
                  FOR field IN string_split(line, ',')] AS fields
      FROM result_lines)
