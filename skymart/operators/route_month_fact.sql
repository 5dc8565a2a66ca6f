-- uses: monthly_ontime, monthly_traffic
SELECT op_unique_carrier, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, arr_delay,
       dep_delay, dest_state_nm, origin_state_nm, year, month, t.unique_carrier_name, passengers, seats,
       occupancy_ratio, freight, mail, distance, data_source, carrier_origin, dest_state_abr, origin_state_abr
FROM monthly_ontime o
JOIN monthly_traffic t USING (year, month, origin_state_nm, dest_state_nm)
WHERE op_unique_carrier = unique_carrier
