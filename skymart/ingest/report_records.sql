-- The records of the on-time and traffic files with their status and, if sound, their cells by name.
-- uses: split_lines
WITH typed_columns AS (
    SELECT family, kind, unnest(columns) AS name
    FROM (VALUES
        ('delay', 'int', [
            'year', 'month', 'origin_state_fips', 'dest_state_fips', 'crs_dep_time', 'dep_time', 'crs_arr_time',
            'arr_time']),
        ('delay', 'bigint', [
            'op_carrier_fl_num', 'origin_airport_id', 'dest_airport_id']),
        ('delay', 'double', [
            'dep_delay', 'dep_delay_new', 'arr_delay', 'arr_delay_new', 'cancelled', 'diverted', 'crs_elapsed_time',
            'taxi_out', 'air_time', 'distance', 'carrier_delay', 'weather_delay', 'nas_delay', 'security_delay',
            'late_aircraft_delay']),
        ('delay', 'date', [
            'fl_date']),
        ('passengers', 'int', [
            'year', 'month', 'aircraft_type']),
        ('passengers', 'bigint', [
            'airline_id', 'origin_airport_id', 'dest_airport_id']),
        ('passengers', 'double', [
            'departures_scheduled', 'departures_performed', 'payload', 'seats', 'passengers', 'freight', 'mail',
            'distance'])
    ) AS declared(family, kind, columns)
), records AS (
    SELECT family, file_path, line_no, len(fields) = len(names) AS complete,
           map_from_entries(list_transform(names, lambda name, i: (lower(name), nullif(fields[i], '')))) AS cells
    FROM split_lines
    WHERE family IN ('delay', 'passengers') AND line <> '' AND line <> header
), misfits AS (
    SELECT DISTINCT file_path, line_no, true AS misfit
    FROM (SELECT file_path, line_no, kind, cells[name] AS cell FROM records JOIN typed_columns USING (family))
    WHERE cell IS NOT NULL AND NOT CASE kind
        WHEN 'int' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(cell, '-?\d+(\.\d+)?') AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE
        ELSE regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' AND try_cast(cell AS DATE) IS NOT NULL END
)
SELECT family, file_path, line_no,
       CASE WHEN NOT complete THEN 'field_count' WHEN misfit THEN 'bad_value' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN cells END AS cell
FROM records
LEFT JOIN misfits USING (file_path, line_no)
