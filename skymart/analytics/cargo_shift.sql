WITH reports AS (
    SELECT *, CASE WHEN freight > 0 THEN freight ELSE 0 END + CASE WHEN mail > 0 THEN mail ELSE 0 END AS cargo
    FROM segments
    WHERE unique_carrier IS NOT NULL AND seats >= 0
), last_year AS (
    SELECT unique_carrier, origin, dest, year + 1 AS year, min(seats) > 0 AS had_seats_only FROM reports GROUP BY ALL
)
SELECT unique_carrier, year, ((month + 2) // 3)::INT AS quarter,
       coalesce(sum(cargo) FILTER (seats > 0), 0) AS belly_pounds,
       coalesce(sum(cargo) FILTER (seats = 0), 0) AS freighter_pounds,
       freighter_pounds / nullif(sum(cargo), 0) AS freighter_share,
       count(DISTINCT (origin, dest)) FILTER (seats = 0 AND cargo > 0 AND had_seats_only) AS converted_routes
FROM reports
LEFT JOIN last_year USING (unique_carrier, origin, dest, year)
GROUP BY unique_carrier, year, quarter
