-- The legs of each aircraft's day, numbered in timetable order.
-- uses: timed_flights
SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY planned_dep, record_id) AS leg
FROM timed_flights
WHERE tail_num IS NOT NULL
