-- uses: domestic_segments
WITH routes AS (
    SELECT origin_state_abr, year, origin, dest, sum(passengers) AS passengers
    FROM domestic_segments
    WHERE origin_state_abr IS NOT NULL AND passengers > 0
    GROUP BY ALL
), ranked AS (
    SELECT origin_state_abr, year,
           (row_number() OVER (PARTITION BY origin_state_abr, year ORDER BY passengers DESC, origin, dest))::INT
               AS place,
           origin, dest, passengers, passengers / sum(passengers) OVER (PARTITION BY origin_state_abr, year) AS share
    FROM routes
)
SELECT r.*, p.place AS previous_place, p.passengers AS previous_passengers
FROM ranked r
LEFT JOIN ranked p ON p.origin_state_abr = r.origin_state_abr AND p.origin = r.origin AND p.dest = r.dest
    AND p.year = r.year - 1
WHERE r.place <= 5
