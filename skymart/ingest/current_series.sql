-- uses: accepted_series_lines
SELECT * EXCLUDE (modified_at, line_no)
FROM accepted_series_lines
QUALIFY row_number() OVER (PARTITION BY date, state ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
