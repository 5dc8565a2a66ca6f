-- Every landed line with its file's family and header, and both split into values.
WITH split AS (
    SELECT *,
           nullif(regexp_extract(file_path, '^landing/(delay|passengers|series)/[^/]*\.csv$', 1), '') AS family,
           list_transform(
               regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
               lambda field: CASE WHEN starts_with(field, '"')
                                  THEN replace(regexp_replace(field, '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"')
                                  ELSE field END
           ) AS fields
    FROM landed_lines
)
SELECT l.*, h.line AS header, h.fields AS names
FROM split l
LEFT JOIN split h ON h.file_path = l.file_path AND h.line_no = 1
