-- uses: state_days
WITH calendar AS (
    SELECT state, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM state_days GROUP BY state
), carried AS (
    SELECT c.state, c.day AS date, d.day IS NOT NULL AS reported,
           last_value(cases IGNORE NULLS) OVER so_far AS cases,
           last_value(deaths IGNORE NULLS) OVER so_far AS deaths,
           last_value(vaccines_administered IGNORE NULLS) OVER so_far AS vaccines_administered
    FROM calendar c
    LEFT JOIN state_days d ON d.state = c.state AND d.day = c.day
    WINDOW so_far AS (PARTITION BY c.state ORDER BY c.day)
)
SELECT *, cases::BIGINT - lag(cases) OVER (PARTITION BY state ORDER BY date) AS case_increase FROM carried
