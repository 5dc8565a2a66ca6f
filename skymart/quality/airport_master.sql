WITH mentioned(in_flights, airport_id, code, city, abr, nm) AS (
    SELECT true, origin_airport_id, origin, origin_city_name, origin_state_abr, origin_state_nm FROM flights
    UNION ALL SELECT true, dest_airport_id, dest, dest_city_name, dest_state_abr, dest_state_nm FROM flights
    UNION ALL SELECT false, origin_airport_id, origin, NULL, origin_state_abr, origin_state_nm FROM segments
    UNION ALL SELECT false, dest_airport_id, dest, NULL, dest_state_abr, dest_state_nm FROM segments
), counted AS (
    SELECT *, count(code) OVER (PARTITION BY airport_id, code) AS code_votes,
           count(city) OVER (PARTITION BY airport_id, city) AS city_votes,
           count(abr) OVER (PARTITION BY airport_id, abr) AS abr_votes
    FROM mentioned
), chosen AS (
    SELECT *, first(code) OVER (PARTITION BY airport_id ORDER BY code_votes DESC, code) AS chosen_code,
           first(city) OVER (PARTITION BY airport_id ORDER BY city_votes DESC, city) AS city_name,
           first(abr) OVER (PARTITION BY airport_id ORDER BY abr_votes DESC, abr) AS state_abr
    FROM counted
), named AS (
    SELECT *, if(state_abr IS NULL, NULL, first(nm) OVER (PARTITION BY state_abr ORDER BY votes DESC, nm)) AS state_nm
    FROM (SELECT *, count(nm) OVER (PARTITION BY state_abr, nm) AS votes FROM chosen)
)
SELECT airport_id, chosen_code AS code, city_name, state_abr, state_nm, count(*) AS mentions,
       count(*) FILTER (in_flights AND wrong) AS flight_repairs,
       count(*) FILTER (NOT in_flights AND wrong) AS segment_repairs
FROM (SELECT *, abr IS DISTINCT FROM state_abr OR nm IS DISTINCT FROM state_nm AS wrong FROM named)
GROUP BY ALL
