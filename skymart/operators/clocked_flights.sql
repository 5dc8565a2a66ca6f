-- The operated flights with their timetable in minutes of the day and their delays by the clock.
WITH minutes AS (
    SELECT *, list_transform(
        [crs_dep_time, dep_time, crs_arr_time, arr_time],
        lambda clock: CASE WHEN clock = 2400 THEN 0
                           WHEN clock BETWEEN 0 AND 2359 AND clock % 100 <= 59 THEN clock // 100 * 60 + clock % 100 END
    ) AS m
    FROM flights
    WHERE cancelled <> 1
      AND crs_dep_time IS NOT NULL AND dep_time IS NOT NULL AND crs_arr_time IS NOT NULL AND arr_time IS NOT NULL
)
SELECT * EXCLUDE (m), m[1] AS planned_dep, m[3] AS planned_arr,
       (m[2] - m[1] + CASE WHEN m[2] // 60 >= 20 AND m[1] // 60 = 0 THEN -1440
                           WHEN m[2] // 60 = 0 AND m[1] // 60 >= 20 THEN 1440 ELSE 0 END)::DOUBLE AS dep_minutes,
       (m[4] - m[3] + CASE WHEN m[4] // 60 >= 20 AND m[3] // 60 = 0 THEN -1440
                           WHEN m[4] // 60 = 0 AND m[3] // 60 >= 20 THEN 1440 ELSE 0 END)::DOUBLE AS arr_minutes
FROM minutes
