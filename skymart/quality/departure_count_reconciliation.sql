-- uses: current_flights, domestic_segments
WITH ontime AS (
    SELECT op_unique_carrier AS carrier, year, month, origin, dest, count(*) AS flown
    FROM current_flights
    WHERE cancelled = 0
    GROUP BY ALL
), traffic AS (
    SELECT unique_carrier AS carrier, year, month, origin, dest, sum(departures_performed) AS reported
    FROM domestic_segments
    GROUP BY ALL
    HAVING reported IS NOT NULL
)
SELECT carrier, year, month, count(*) AS routes, count(*) FILTER (flown = reported) AS agreeing_routes,
       sum(flown)::BIGINT AS flown, sum(reported) AS reported, sum(abs(reported - flown)) AS absolute_gap
FROM ontime
JOIN traffic USING (carrier, year, month, origin, dest)
GROUP BY ALL
