-- uses: clocked_flights, current_flights
SELECT *
FROM clocked_flights
WHERE record_id IN (SELECT record_id FROM current_flights) AND dep_minutes IS NOT NULL AND arr_minutes IS NOT NULL
