-- uses: clocked_flights
WITH periods AS (
    SELECT origin, year, month, count(*) AS flights, list_sort(list(dep_minutes)) AS delays
    FROM clocked_flights
    WHERE dep_minutes IS NOT NULL
    GROUP BY origin, year, ROLLUP (month)
)
SELECT origin, year, month, flights, delays[(flights * 50 + 99) // 100] AS p50,
       delays[(flights * 90 + 99) // 100] AS p90, delays[(flights * 99 + 99) // 100] AS p99
FROM periods
