-- uses: current_flights
WITH records AS (
    SELECT *, [crs_dep_time, dep_time, crs_arr_time, arr_time] AS clocks,
           list_sum([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS causes
    FROM flights
)
SELECT record_id, 'cancel_flag' AS rule FROM records WHERE cancelled IS NULL OR cancelled NOT IN (0, 1)
UNION ALL
SELECT record_id, 'missing_clock' FROM records WHERE cancelled = 0 AND list_count(clocks) < 4
UNION ALL
SELECT record_id, 'invalid_clock' FROM records
WHERE len(list_filter(clocks, lambda clock: clock < 0 OR clock > 2400 OR clock % 100 > 59)) > 0
UNION ALL
SELECT record_id, 'month_mismatch' FROM records WHERE year <> year(fl_date) OR month <> month(fl_date)
UNION ALL
SELECT record_id, 'missing_state' FROM records
WHERE origin_state_abr || origin_state_nm || dest_state_abr || dest_state_nm IS NULL
UNION ALL
SELECT record_id, 'cause_sum' FROM records WHERE abs(causes - arr_delay) > 0.5
UNION ALL
SELECT record_id, 'superseded' FROM records WHERE record_id NOT IN (SELECT record_id FROM current_flights)
