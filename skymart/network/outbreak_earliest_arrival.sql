-- uses: state_days
WITH RECURSIVE flown AS (
    SELECT DISTINCT origin, origin_state_abr, dest, fl_date FROM flights WHERE cancelled = 0
), starts AS (
    SELECT state AS source_state, min(day) AS start_day FROM state_days WHERE cases > 0 GROUP BY state
), reached(source_state, airport, reached_on) USING KEY (source_state, airport) AS (
    SELECT DISTINCT source_state, origin, start_day FROM starts JOIN flown ON origin_state_abr = source_state
    UNION ALL
    SELECT r.source_state, f.dest, min(f.fl_date)
    FROM reached r
    JOIN flown f ON f.origin = r.airport AND f.fl_date > r.reached_on
    LEFT JOIN recurring.reached known ON known.source_state = r.source_state AND known.airport = f.dest
    WHERE known.reached_on IS NULL OR f.fl_date < known.reached_on
    GROUP BY r.source_state, f.dest
)
SELECT source_state, airport, reached_on, (reached_on - start_day)::INT AS days_after
FROM reached
JOIN starts USING (source_state)
