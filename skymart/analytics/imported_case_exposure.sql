-- uses: state_days, domestic_segments
WITH densities AS (
    SELECT state AS origin_state_abr, year(day) AS year, month(day) AS month, avg(case_density) AS density
    FROM state_days
    GROUP BY ALL
), flows AS (
    SELECT origin_state_abr, dest_state_abr, s.year, s.month, sum(passengers) AS carried,
           sum(passengers) * max(density) / 100000 AS imported
    FROM domestic_segments s
    LEFT JOIN densities USING (origin_state_abr, year, month)
    WHERE s.year IN (2020, 2021) AND passengers > 0 AND origin_state_abr <> dest_state_abr
    GROUP BY ALL
)
SELECT dest_state_abr, year, month, sum(carried) AS passengers,
       coalesce(sum(carried) FILTER (imported IS NULL), 0) AS uncovered_passengers, sum(imported) AS exposure,
       first(origin_state_abr ORDER BY imported DESC, origin_state_abr) FILTER (imported IS NOT NULL) AS top_source
FROM flows
GROUP BY ALL
