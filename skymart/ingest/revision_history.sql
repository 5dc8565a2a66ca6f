-- uses: accepted_series_lines
WITH openings AS (
    SELECT *, [cases, deaths, new_cases, new_deaths, vaccines_administered] AS figures
    FROM accepted_series_lines
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY date, state ORDER BY modified_at, file_path, line_no)
)
SELECT date, state, (row_number() OVER fetched)::INT AS version, cases, deaths, new_cases, new_deaths,
       vaccines_administered, modified_at AS valid_from, lead(modified_at) OVER fetched AS valid_to
FROM openings
WINDOW fetched AS (PARTITION BY date, state ORDER BY modified_at, file_path, line_no)
