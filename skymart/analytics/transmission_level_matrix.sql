-- uses: state_days, clocked_flights
WITH levels AS (
    SELECT state, day, cdc_transmission_level AS level FROM state_days WHERE cdc_transmission_level IS NOT NULL
)
SELECT year(f.fl_date)::INT AS year,
       CASE WHEN f.fl_date - o.day <= 7 THEN o.level END AS origin_level,
       CASE WHEN f.fl_date - d.day <= 7 THEN d.level END AS dest_level,
       count(*) AS flights, count(*) FILTER (f.cancelled = 1) AS cancelled, avg(arr_minutes) AS arr_delay
FROM flights f
LEFT JOIN clocked_flights USING (record_id)
ASOF LEFT JOIN levels o ON o.state = f.origin_state_abr AND o.day <= f.fl_date
ASOF LEFT JOIN levels d ON d.state = f.dest_state_abr AND d.day <= f.fl_date
WHERE year(f.fl_date) IN (2020, 2021)
GROUP BY ALL
