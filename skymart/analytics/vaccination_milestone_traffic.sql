-- uses: dated_series, domestic_segments
WITH milestones AS (
    SELECT state, milestone_pct, min(day) AS reached_on
    FROM dated_series
    JOIN (VALUES (10, 0.1::DOUBLE), (25, 0.25), (50, 0.5)) AS m(milestone_pct, share)
        ON vaccinations_completed_ratio >= share
    WHERE state IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), around AS (
    SELECT m.*, passengers, date_diff('month', reached_on, make_date(year, month, 1)) AS later
    FROM milestones m
    LEFT JOIN domestic_segments ON origin_state_abr = state
), totals AS (
    SELECT state, milestone_pct, reached_on,
           coalesce(sum(passengers) FILTER (later BETWEEN -3 AND -1), 0) AS passengers_before,
           coalesce(sum(passengers) FILTER (later BETWEEN 1 AND 3), 0) AS passengers_after,
           coalesce(sum(passengers) FILTER (later BETWEEN -27 AND -25), 0) AS usual_before,
           coalesce(sum(passengers) FILTER (later BETWEEN -23 AND -21), 0) AS usual_after
    FROM around
    GROUP BY ALL
)
SELECT * EXCLUDE (usual_before, usual_after),
       CASE WHEN passengers_before > 0 THEN passengers_after / passengers_before END AS growth,
       CASE WHEN usual_before > 0 THEN usual_after / usual_before END AS usual_growth
FROM totals
