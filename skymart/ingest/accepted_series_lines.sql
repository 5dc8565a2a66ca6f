-- The lines of the epidemic fetches that have their header's fields, a state and a valid date.
-- uses: split_lines
WITH records AS (
    SELECT *, fields[list_position(names, 'date')] AS date_text, list_transform(
        fields, lambda cell: CASE WHEN regexp_full_match(cell, '-?\d+') THEN try_cast(cell AS INT) END
    ) AS whole
    FROM split_lines
    WHERE family = 'series' AND line_no > 1 AND len(fields) = len(names)
)
SELECT try_cast(date_text AS DATE) AS date, fields[list_position(names, 'state')] AS state,
       whole[list_position(names, 'actuals.cases')] AS cases,
       whole[list_position(names, 'actuals.deaths')] AS deaths,
       whole[list_position(names, 'actuals.newCases')] AS new_cases,
       whole[list_position(names, 'actuals.newDeaths')] AS new_deaths,
       whole[list_position(names, 'actuals.vaccinesAdministered')] AS vaccines_administered,
       modified_at, file_path, line_no
FROM records
WHERE state <> '' AND regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001' AND date IS NOT NULL
