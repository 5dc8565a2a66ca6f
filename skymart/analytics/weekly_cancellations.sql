WITH weeks AS (
    SELECT op_unique_carrier, date_trunc('week', fl_date)::DATE AS week_start, count(*) AS scheduled,
           count(*) FILTER (f.cancelled = 1) AS cancelled,
           count(*) FILTER (f.cancelled = 1 AND cancellation_code = 'A') AS by_carrier,
           count(*) FILTER (f.cancelled = 1 AND cancellation_code = 'B') AS by_weather,
           count(*) FILTER (f.cancelled = 1 AND cancellation_code = 'C') AS by_air_system,
           count(*) FILTER (f.cancelled = 1 AND cancellation_code = 'D') AS by_security,
           count(*) FILTER (f.cancelled = 1
               AND coalesce(cancellation_code, '') NOT IN ('A', 'B', 'C', 'D')) AS by_unknown
    FROM flights f
    GROUP BY ALL
)
SELECT w.*, w.cancelled / w.scheduled AS cancel_rate, p.cancelled / p.scheduled AS rate_year_before
FROM weeks w
LEFT JOIN weeks p ON p.op_unique_carrier = w.op_unique_carrier AND p.week_start = w.week_start - 364
