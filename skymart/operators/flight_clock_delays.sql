-- uses: clocked_flights
SELECT record_id, dep_minutes, arr_minutes FROM clocked_flights
