-- uses: split_lines
WITH files AS (
    SELECT file_path, family, count(*) AS line_count, count(*) FILTER (line = '') AS empty_lines,
           sum(strlen(line) + 1)::BIGINT AS byte_count, min(modified_at) AS modified_at,
           list((line_no, line) ORDER BY line_no) AS content
    FROM split_lines
    GROUP BY ALL
)
SELECT file_path, family, line_count, empty_lines, byte_count,
       nullif(first_value(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path), file_path) AS copy_of
FROM files
