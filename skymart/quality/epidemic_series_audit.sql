-- uses: dated_series
WITH days AS (
    SELECT state, day, count(*) AS copies, max(cases) AS cases, max(new_cases) AS new_cases
    FROM dated_series
    WHERE day IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, day - lag(day) OVER in_order - 1 AS gap, lag(cases IGNORE NULLS) OVER in_order AS earlier_cases
    FROM days
    WINDOW in_order AS (PARTITION BY state ORDER BY day)
), states AS (
    SELECT state, count(*) AS series_rows, count(*) - count(day) AS bad_dates FROM dated_series GROUP BY state
)
SELECT s.state, series_rows, bad_dates, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (copies > 1) AS repeated_days,
       coalesce(max(day) - min(day) + 1 - count(day), 0) AS missing_days, coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (cases < earlier_cases) AS falling_days, count(*) FILTER (new_cases < 0) AS negative_days
FROM states s
LEFT JOIN compared c ON c.state IS NOT DISTINCT FROM s.state
GROUP BY ALL
