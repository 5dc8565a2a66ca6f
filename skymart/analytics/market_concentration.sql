-- uses: domestic_segments
WITH shares AS (
    SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b, year, unique_carrier,
           sum(passengers) AS carried, carried / sum(carried) OVER (PARTITION BY airport_a, airport_b, year) AS share
    FROM domestic_segments
    WHERE unique_carrier IS NOT NULL AND passengers > 0 AND origin <> dest
    GROUP BY airport_a, airport_b, year, unique_carrier
), markets AS (
    SELECT airport_a, airport_b, year, sum(carried) AS passengers, count(*) AS carriers,
           10000 * sum(share * share) AS hhi,
           first(unique_carrier ORDER BY carried DESC, unique_carrier) AS leader, max(share) AS leader_share
    FROM shares
    GROUP BY ALL
)
SELECT m.*, p.hhi AS previous_hhi
FROM markets m
LEFT JOIN markets p ON p.airport_a = m.airport_a AND p.airport_b = m.airport_b AND p.year = m.year - 1
