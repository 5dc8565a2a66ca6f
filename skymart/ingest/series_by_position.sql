-- uses: split_lines
WITH records AS (
    SELECT *, list_transform(
        fields, lambda cell: CASE WHEN regexp_full_match(cell, '-?\d+') THEN try_cast(cell AS INT) END
    ) AS whole
    FROM split_lines
    WHERE family = 'series' AND line <> '' AND line IS DISTINCT FROM header
)
SELECT file_path, line_no, len(fields)::INT AS field_count,
       nullif(fields[1], '') AS date, nullif(fields[2], '') AS country, nullif(fields[3], '') AS state,
       whole[5] AS fips, whole[9] AS cases, whole[10] AS deaths, whole[13] AS contact_tracers,
       whole[22] AS new_cases, whole[38] AS new_deaths,
       CASE WHEN regexp_full_match(fields[37], '-?\d+(\.\d+)?') AND isfinite(try_cast(fields[37] AS DOUBLE))
            THEN try_cast(fields[37] AS DOUBLE) END AS vaccinations_completed_ratio,
       whole[39] AS vaccines_administered, whole[41] AS cdc_transmission_level
FROM records
