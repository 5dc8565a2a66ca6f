-- uses: clocked_flights
SELECT op_unique_carrier, year, month, side, count(*) AS compared, count(*) FILTER (clock = reported) AS agreeing,
       count(*) FILTER (clock <> reported AND (clock - reported) % 1440 = 0) AS off_by_days,
       compared - agreeing - off_by_days AS off_otherwise, avg(clock) AS mean_clock, avg(reported) AS mean_reported
FROM (
    SELECT *, 'dep' AS side, dep_minutes AS clock, dep_delay AS reported FROM clocked_flights
    UNION ALL
    SELECT *, 'arr', arr_minutes, arr_delay FROM clocked_flights
)
WHERE clock IS NOT NULL AND reported IS NOT NULL
GROUP BY op_unique_carrier, year, month, side
