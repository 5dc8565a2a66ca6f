-- uses: domestic_segments
WITH compared AS (
    SELECT *, year < 2020 AS earlier, unnest(if(year < 2020, [2020, 2021], [year])) AS compared_year
    FROM domestic_segments
    WHERE year BETWEEN 2018 AND 2021 AND unique_carrier IS NOT NULL AND passengers IS NOT NULL
      AND departures_performed > 0 AND seats > 0
), routes AS (
    SELECT unique_carrier, origin, dest, compared_year, month,
           sum(departures_performed) FILTER (NOT earlier) AS d, sum(departures_performed) FILTER (earlier) / 2 AS d0,
           sum(seats) FILTER (NOT earlier) AS s, sum(seats) FILTER (earlier) / 2 AS s0,
           sum(passengers) FILTER (NOT earlier) AS p, sum(passengers) FILTER (earlier) / 2 AS p0
    FROM compared
    GROUP BY ALL
)
SELECT unique_carrier, compared_year AS year, month,
       coalesce(sum(p0), 0) AS baseline_passengers, coalesce(sum(p), 0) AS passengers,
       coalesce(sum(-p0) FILTER (d IS NULL), 0) AS dropped_effect,
       coalesce(sum(p) FILTER (d0 IS NULL), 0) AS opened_effect,
       coalesce(sum((d - d0) * p0 / d0), 0) AS frequency_effect,
       coalesce(sum((s - d * s0 / d0) * p0 / s0), 0) AS size_effect,
       coalesce(sum(p - s * p0 / s0), 0) AS occupancy_effect
FROM routes
GROUP BY ALL
