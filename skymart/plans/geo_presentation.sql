-- uses: dashboard_mart
SELECT m.*, nullif(o.latitude, '') AS origin_state_latitude, nullif(o.longitude, '') AS origin_state_longitude,
       nullif(d.latitude, '') AS dest_state_latitude, nullif(d.longitude, '') AS dest_state_longitude
FROM dashboard_mart m
JOIN origin_states o ON o.origin_state = m.origin_state_abr
JOIN dest_states d ON d.dest_state = m.dest_state_abr
