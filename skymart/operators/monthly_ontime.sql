-- uses: route_punctuality, trade_names
SELECT op_unique_carrier, trade_name AS unique_carrier_name, month, year,
       carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, arr_delay, dep_delay,
       dest_state_nm, origin_state_nm
FROM route_punctuality
LEFT JOIN (SELECT DISTINCT code, description FROM carriers) ON code = op_unique_carrier
LEFT JOIN trade_names ON legal_name = description
