-- uses: state_days
WITH calendar AS (
    SELECT state, unnest(generate_series(DATE '2019-12-26', DATE '2021-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT origin_state_abr AS state FROM flights WHERE origin_state_abr IS NOT NULL)
), daily AS (
    SELECT state, date, count(record_id) AS scheduled, count(*) FILTER (cancelled = 1) AS cancelled
    FROM calendar
    LEFT JOIN flights ON origin_state_abr = state AND fl_date = date
    GROUP BY ALL
)
SELECT d.*, new_cases, sum(scheduled) OVER week / 7 AS scheduled_7d,
       sum(cancelled) OVER week / nullif(sum(scheduled) OVER week, 0) AS cancel_rate_7d,
       avg(new_cases) OVER week AS new_cases_7d
FROM daily d
LEFT JOIN state_days s ON s.state = d.state AND day = date
WINDOW week AS (PARTITION BY d.state ORDER BY date ROWS 6 PRECEDING)
QUALIFY year(date) >= 2020
