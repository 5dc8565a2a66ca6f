-- uses: split_lines
WITH cells AS (
    SELECT family, line <> header AS counted, unnest(fields) AS cell,
           unnest(list_transform(names, lambda name, i: coalesce(nullif(name, ''), '_c' || (i - 1)))) AS column_name
    FROM split_lines
    WHERE family IN ('delay', 'passengers') AND len(fields) = len(names)
), counts AS (
    SELECT family, column_name,
           count(*) FILTER (counted AND cell = '') AS empty_cells,
           count(*) FILTER (counted AND regexp_full_match(cell, '-?\d+')) AS whole_cells,
           count(*) FILTER (counted AND regexp_full_match(cell, '-?\d+\.\d+')) AS decimal_cells,
           count(*) FILTER (counted) - empty_cells - whole_cells - decimal_cells AS text_cells,
           count(*) FILTER (counted AND regexp_full_match(cell, '-?\d+')
               AND try_cast(cell AS INT) IS NULL) AS wide_cells
    FROM cells
    GROUP BY family, column_name
)
SELECT * EXCLUDE (wide_cells),
       CASE WHEN text_cells > 0 OR whole_cells + decimal_cells = 0 THEN 'string' WHEN decimal_cells > 0 THEN 'double'
            WHEN wide_cells = 0 THEN 'int' ELSE 'bigint' END AS inferred_type
FROM counts
