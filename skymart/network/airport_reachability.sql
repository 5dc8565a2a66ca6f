-- uses: domestic_segments
WITH RECURSIVE links AS (
    SELECT DISTINCT year, month, origin, dest FROM domestic_segments WHERE passengers > 0 AND origin <> dest
), trips(year, month, airport, reached, legs) USING KEY (year, month, airport, reached) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT t.year, t.month, t.airport, l.dest, t.legs + 1
    FROM trips t
    JOIN links l ON l.year = t.year AND l.month = t.month AND l.origin = t.reached
    ANTI JOIN recurring.trips k
        ON k.year = t.year AND k.month = t.month AND k.airport = t.airport AND k.reached = l.dest
    WHERE l.dest <> t.airport
)
SELECT year, month, airport, count(*) AS reachable, count(*) FILTER (legs = 1) AS nonstop,
       count(*) FILTER (legs <= 2) AS within_two, avg(legs) AS mean_legs, max(legs) AS max_legs
FROM trips
GROUP BY ALL
