WITH numbered AS (
    SELECT file_name, line_text, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_number,
           split_part(file_name, '/', 1) AS folder, split_part(file_name, '/', 2) AS batch_id,
           NOT regexp_full_match(line_text || ',', '( *("([^"]|"")*" *|[^", ][^,]*)?,)+') AS malformed,
           [trim(field, ' ')
            FOR field IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS written
    FROM landing_lines
    WHERE trim(line_text, ' ') <> '' AND folder IN ('students', 'colleges', 'companies', 'offers')
)
SELECT * EXCLUDE (written), 'RAW_' || upper(folder) AS entity,
       [if(value IN ('', 'NULL', 'null'), NULL, value)
        FOR value IN [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN written]] AS fields,
       [if(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(value AS DOUBLE)),
           try_cast(value AS DOUBLE), NULL) FOR value IN fields] AS numbers
FROM numbered
WHERE row_number > 0
