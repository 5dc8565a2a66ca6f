-- uses: clocked_flights
SELECT year, string_split(origin_city_name, ',')[1] AS origin_city, origin_state_abr,
       string_split(dest_city_name, ',')[1] AS dest_city, dest_state_abr, count(*) AS flights,
       count(DISTINCT (origin, dest)) AS airport_pairs, avg(dep_minutes) AS dep_delay, avg(arr_minutes) AS arr_delay
FROM clocked_flights
GROUP BY ALL
