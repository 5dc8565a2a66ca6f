-- uses: clocked_flights, monthly_traffic, monthly_epidemic_closing
WITH punctuality AS (
    SELECT op_unique_carrier, year, month, origin_state_nm, dest_state_nm,
           avg(carrier_delay) AS carrier_delay, avg(weather_delay) AS weather_delay, avg(nas_delay) AS nas_delay,
           avg(security_delay) AS security_delay, avg(late_aircraft_delay) AS late_aircraft_delay,
           avg(arr_minutes + CASE WHEN arr_minutes < -720 THEN 1440 WHEN arr_minutes > 719 THEN -1440
               ELSE 0 END) AS arr_delay,
           avg(dep_minutes + CASE WHEN dep_minutes < -720 THEN 1440 WHEN dep_minutes > 719 THEN -1440
               ELSE 0 END) AS dep_delay
    FROM clocked_flights
    GROUP BY ALL
), fact AS (
    SELECT op_unique_carrier, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, arr_delay,
           dep_delay, dest_state_nm, origin_state_nm, year, month, unique_carrier_name, passengers, seats,
           occupancy_ratio, freight, mail, distance, data_source, carrier_origin, dest_state_abr, origin_state_abr
    FROM punctuality
    JOIN monthly_traffic USING (year, month, origin_state_nm, dest_state_nm)
    WHERE op_unique_carrier = unique_carrier AND year BETWEEN 2018 AND 2021
), series AS (
    SELECT * FROM monthly_epidemic_closing WHERE year IN (2020, 2021)
)
SELECT f.*,
       o.cases AS originstatecases, o.deaths AS originstatedeaths, o.new_cases AS originstatenewcases,
       o.new_deaths AS originstatenewdeaths, o.vaccines_administered AS originstatevaccadmin,
       d.cases AS deststatecases, d.deaths AS deststatedeaths, d.new_cases AS deststatenewcases,
       d.new_deaths AS deststatenewdeaths, d.vaccines_administered AS deststatevaccadmin
FROM fact f
LEFT JOIN series o ON o.year = f.year AND o.month = f.month AND o.state = f.origin_state_abr
LEFT JOIN series d ON d.year = f.year AND d.month = f.month AND d.state = f.dest_state_abr
