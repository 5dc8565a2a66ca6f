-- uses: split_lines, report_records
WITH files AS (
    SELECT file_path, min(modified_at) AS modified_at, list((line_no, line) ORDER BY line_no) AS content
    FROM split_lines
    WHERE family = 'passengers'
    GROUP BY file_path
)
SELECT file_path, line_no,
       cell['year']::INT AS year,
       cell['month']::INT AS month,
       cell['departures_scheduled']::DOUBLE AS departures_scheduled,
       cell['departures_performed']::DOUBLE AS departures_performed,
       cell['payload']::DOUBLE AS payload,
       cell['seats']::DOUBLE AS seats,
       cell['passengers']::DOUBLE AS passengers,
       cell['freight']::DOUBLE AS freight,
       cell['mail']::DOUBLE AS mail,
       cell['distance']::DOUBLE AS distance,
       cell['airline_id']::BIGINT AS airline_id,
       cell['unique_carrier'] AS unique_carrier,
       cell['unique_carrier_name'] AS unique_carrier_name,
       cell['origin_airport_id']::BIGINT AS origin_airport_id,
       cell['origin'] AS origin,
       cell['origin_state_abr'] AS origin_state_abr,
       cell['origin_state_nm'] AS origin_state_nm,
       cell['dest_airport_id']::BIGINT AS dest_airport_id,
       cell['dest'] AS dest,
       cell['dest_state_abr'] AS dest_state_abr,
       cell['dest_state_nm'] AS dest_state_nm,
       cell['aircraft_type']::INT AS aircraft_type,
       cell['class'] AS class,
       cell['data_source'] AS data_source
FROM report_records
WHERE status = 'ok'
  AND file_path IN (SELECT first(file_path ORDER BY modified_at, file_path) FROM files GROUP BY content)
