-- uses: state_days
WITH high AS (
    SELECT state, day, case_density, coalesce(day - lag(day) OVER (PARTITION BY state ORDER BY day) > 7, true) AS opens
    FROM state_days
    WHERE case_density >= 25
), waves AS (
    SELECT state, start_day, max(day) AS end_day, count(*)::INT AS high_days,
           first(day ORDER BY case_density DESC, day) AS peak_day, max(case_density) AS peak_density
    FROM (SELECT *, max(day) FILTER (opens) OVER (PARTITION BY state ORDER BY day) AS start_day FROM high)
    GROUP BY ALL
    HAVING count(*) >= 14
)
SELECT w.*, count(record_id) AS flights, count(*) FILTER (cancelled = 1) AS cancelled
FROM waves w
LEFT JOIN flights ON origin_state_abr = state AND fl_date BETWEEN start_day AND end_day
GROUP BY ALL
