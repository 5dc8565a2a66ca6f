WITH mentions AS (
    SELECT origin_state_abr AS state_abr, origin_state_nm AS state_nm, true AS by_flight FROM flights
    UNION ALL SELECT dest_state_abr, dest_state_nm, true FROM flights
    UNION ALL SELECT origin_state_abr, origin_state_nm, false FROM segments
    UNION ALL SELECT dest_state_abr, dest_state_nm, false FROM segments
), spellings AS (
    SELECT state_abr, state_nm, count(*) FILTER (by_flight) AS flight_mentions,
           count(*) FILTER (NOT by_flight) AS segment_mentions
    FROM mentions
    WHERE state_abr IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT state_abr, first(state_nm ORDER BY flight_mentions + segment_mentions DESC, state_nm) AS usual_name
    FROM spellings
    WHERE state_nm IS NOT NULL
    GROUP BY state_abr
)
SELECT *, state_nm IS NULL OR state_nm <> usual_name AS is_variant FROM spellings LEFT JOIN usual USING (state_abr)
