-- uses: clocked_flights
SELECT op_unique_carrier, year, month, origin_state_nm, dest_state_nm, count(*) AS flights,
       avg(dep_minutes) AS dep_delay, avg(arr_minutes) AS arr_delay,
       avg(carrier_delay) AS carrier_delay, avg(weather_delay) AS weather_delay, avg(nas_delay) AS nas_delay,
       avg(security_delay) AS security_delay, avg(late_aircraft_delay) AS late_aircraft_delay
FROM clocked_flights
GROUP BY ALL
