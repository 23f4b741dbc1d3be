SELECT file_name, row_number, entity,
       CASE WHEN malformed THEN 'malformed' WHEN len(fields) < expected THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS problem,
       if(malformed, NULL, len(fields))::INTEGER AS field_count, line_text
FROM landed_lines
JOIN (VALUES ('students', 15), ('colleges', 10), ('companies', 10), ('offers', 16)) AS widths(folder, expected)
     USING (folder)
WHERE malformed OR len(fields) <> expected
