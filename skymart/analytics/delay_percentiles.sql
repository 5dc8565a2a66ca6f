-- uses: clocked_flights
WITH carrier_years AS (
    SELECT op_unique_carrier, year, count(*) AS flights, list(arr_minutes ORDER BY arr_minutes) AS delays,
           count(*) FILTER (arr_minutes < 15) / count(*) AS on_time_share
    FROM clocked_flights
    WHERE arr_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT op_unique_carrier, year, flights, delays[(flights * 50 + 99) // 100] AS p50,
       delays[(flights * 90 + 99) // 100] AS p90, delays[(flights * 99 + 99) // 100] AS p99, on_time_share,
       (rank() OVER (PARTITION BY year ORDER BY on_time_share DESC))::INT AS place
FROM carrier_years
