-- uses: clocked_flights
WITH causes AS (
    SELECT op_unique_carrier, year, month, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
           unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS delay
    FROM clocked_flights
), totals AS (
    SELECT op_unique_carrier, year, month, cause, count(*) FILTER (delay > 0) AS flights_affected,
           coalesce(sum(delay) FILTER (delay > 0), 0) AS minutes
    FROM causes
    GROUP BY ALL
)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY op_unique_carrier, year, month), 0) AS share,
       minutes / nullif(flights_affected, 0) AS mean_minutes
FROM totals
