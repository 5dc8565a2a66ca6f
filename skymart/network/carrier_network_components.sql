-- uses: domestic_segments
WITH RECURSIVE links AS (
    SELECT DISTINCT unique_carrier, year, month, unnest([origin, dest]) AS here, unnest([dest, origin]) AS there
    FROM domestic_segments
    WHERE unique_carrier IS NOT NULL AND passengers > 0 AND origin <> dest
), connected AS (
    SELECT unique_carrier, year, month, here AS airport, here FROM links
    UNION
    SELECT unique_carrier, year, month, airport, there
    FROM connected JOIN links USING (unique_carrier, year, month, here)
), pieces AS (
    SELECT unique_carrier, year, month, airport, min(here) AS component, count(*) AS component_size
    FROM connected
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY unique_carrier, year, month ORDER BY component_size DESC, component) = 1 AS is_main
FROM pieces
