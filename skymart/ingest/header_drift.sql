-- uses: split_lines
WITH headers AS (
    SELECT file_path, names, lag(names) OVER (ORDER BY modified_at, file_path) AS old_names
    FROM split_lines
    WHERE family = 'series' AND line_no = 1
)
SELECT DISTINCT file_path, field_name,
       list_position(old_names, field_name)::INT AS old_position, list_position(names, field_name)::INT AS new_position,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END AS change,
       list_has_any([old_position, new_position], [1, 3, 9, 10, 22, 38, 39]) AS affects_rollup
FROM (SELECT *, unnest(old_names || names) AS field_name FROM headers WHERE old_names IS NOT NULL)
WHERE old_position IS DISTINCT FROM new_position
