-- uses: published_mart, monthly_epidemic
WITH ends AS (
    SELECT unnest([origin_state_abr, dest_state_abr]) AS place, unnest([true, false]) AS outbound,
           year, month, passengers, dep_delay
    FROM (SELECT DISTINCT * FROM published_mart)
), flows AS (
    SELECT place AS state, year, month, coalesce(sum(passengers) FILTER (outbound), 0) AS outbound_passengers,
           coalesce(sum(passengers) FILTER (NOT outbound), 0) AS inbound_passengers,
           sum(passengers * dep_delay) FILTER (outbound AND passengers > 0)
               / sum(passengers) FILTER (outbound AND passengers > 0 AND dep_delay IS NOT NULL) AS dep_delay
    FROM ends
    WHERE place IS NOT NULL
    GROUP BY ALL
), positions AS (
    SELECT origin_state,
           min(try_cast(latitude AS DOUBLE)) FILTER (regexp_full_match(latitude, '-?\d+(\.\d+)?')) AS latitude,
           min(try_cast(longitude AS DOUBLE)) FILTER (regexp_full_match(longitude, '-?\d+(\.\d+)?')) AS longitude
    FROM origin_states
    GROUP BY ALL
)
SELECT f.*, newcases AS new_cases, latitude, longitude
FROM flows f
LEFT JOIN monthly_epidemic e ON e.state = f.state AND covidyear = year AND covidmonth = month
LEFT JOIN positions ON origin_state = f.state
