-- uses: domestic_segments
WITH named AS (
    SELECT unnest(['carrier', 'state', 'airport']) AS level, unnest([unique_carrier, origin_state_abr, origin]) AS name,
           year, month, passengers
    FROM domestic_segments
    WHERE year BETWEEN 2018 AND 2021
), calendar AS (
    SELECT level, name, (2020 + step // 12)::INT AS year, (step % 12 + 1)::INT AS month
    FROM (SELECT *, unnest(range(24)) AS step FROM (SELECT DISTINCT level, name FROM named WHERE name IS NOT NULL))
), totals AS (
    SELECT level, name, c.year, month, coalesce(sum(passengers) FILTER (n.year = c.year), 0) AS passengers,
           coalesce(sum(passengers) FILTER (n.year <= 2019), 0) / 2 AS baseline
    FROM calendar c
    LEFT JOIN named n USING (level, name, month)
    GROUP BY ALL
)
SELECT *, CASE WHEN baseline > 0 THEN passengers / baseline END AS recovery FROM totals
