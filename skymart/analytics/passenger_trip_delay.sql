-- uses: current_flights, flight_clock_delays, domestic_segments
WITH scheduled AS (
    SELECT record_id, op_unique_carrier, origin, dest, year, month, cancelled, arr_minutes,
           (fl_date - DATE '1970-01-01') * 1440 + crs_dep_time % 2400 // 100 * 60 + crs_dep_time % 100 AS leaves
    FROM current_flights LEFT JOIN flight_clock_delays USING (record_id)
    WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
), rebookings AS (
    SELECT c.record_id, first(a.leaves - c.leaves + a.arr_minutes ORDER BY a.leaves, a.record_id) AS lost_minutes
    FROM scheduled c JOIN scheduled a USING (op_unique_carrier, origin, dest)
    WHERE c.cancelled = 1 AND a.arr_minutes IS NOT NULL AND a.leaves - c.leaves BETWEEN 1 AND 1440
    GROUP BY c.record_id
), loads AS (
    SELECT unique_carrier AS op_unique_carrier, origin, dest, year, month,
           sum(passengers) / sum(departures_performed) AS on_board
    FROM domestic_segments
    WHERE passengers > 0 AND departures_performed > 0
    GROUP BY ALL
)
SELECT op_unique_carrier, year, month, count(*) AS flights, count(*) FILTER (on_board IS NULL) AS unmatched_flights,
       coalesce(sum(on_board), 0) AS passengers,
       coalesce(sum(on_board) FILTER (lost_minutes IS NOT NULL), 0) AS rebooked_passengers,
       coalesce(sum(on_board) FILTER (cancelled = 1 AND lost_minutes IS NULL), 0) AS stranded_passengers,
       coalesce(sum(on_board * arr_minutes / 60) FILTER (arr_minutes > 0), 0) AS late_hours,
       coalesce(sum(on_board * lost_minutes / 60) FILTER (lost_minutes > 0), 0) AS rebooking_hours
FROM scheduled
LEFT JOIN rebookings USING (record_id)
LEFT JOIN loads USING (op_unique_carrier, origin, dest, year, month)
GROUP BY ALL
