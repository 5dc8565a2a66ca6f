-- uses: clocked_flights, domestic_segments
WITH ontime AS (
    SELECT op_unique_carrier AS carrier, year, month, origin_state_nm, dest_state_nm, count(*) AS flown
    FROM clocked_flights
    GROUP BY ALL
), traffic AS (
    SELECT unique_carrier AS carrier,
           year, month, origin_state_nm, dest_state_nm, coalesce(sum(passengers), 0) AS carried
    FROM domestic_segments
    GROUP BY ALL
)
SELECT carrier, year, month, count(flown + carried) AS matched_pairs,
       count(*) FILTER (carried IS NULL) AS ontime_only_pairs, count(*) FILTER (flown IS NULL) AS traffic_only_pairs,
       coalesce(sum(flown) FILTER (carried IS NOT NULL), 0)::BIGINT AS matched_flights,
       coalesce(sum(flown) FILTER (carried IS NULL), 0)::BIGINT AS lost_flights,
       coalesce(sum(carried) FILTER (flown IS NOT NULL), 0) AS matched_passengers,
       coalesce(sum(carried) FILTER (flown IS NULL), 0) AS lost_passengers
FROM ontime
FULL JOIN traffic USING (carrier, year, month, origin_state_nm, dest_state_nm)
GROUP BY ALL
