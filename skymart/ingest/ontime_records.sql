-- uses: report_records
SELECT file_path, line_no, status,
       cell['year']::INT AS year,
       cell['month']::INT AS month,
       cell['fl_date']::DATE AS fl_date,
       cell['op_unique_carrier'] AS op_unique_carrier,
       cell['tail_num'] AS tail_num,
       cell['op_carrier_fl_num']::BIGINT AS op_carrier_fl_num,
       cell['origin_airport_id']::BIGINT AS origin_airport_id,
       cell['origin'] AS origin,
       cell['origin_city_name'] AS origin_city_name,
       cell['origin_state_abr'] AS origin_state_abr,
       cell['origin_state_fips']::INT AS origin_state_fips,
       cell['origin_state_nm'] AS origin_state_nm,
       cell['dest_airport_id']::BIGINT AS dest_airport_id,
       cell['dest'] AS dest,
       cell['dest_city_name'] AS dest_city_name,
       cell['dest_state_abr'] AS dest_state_abr,
       cell['dest_state_fips']::INT AS dest_state_fips,
       cell['dest_state_nm'] AS dest_state_nm,
       cell['crs_dep_time']::INT AS crs_dep_time,
       cell['dep_time']::INT AS dep_time,
       cell['dep_delay']::DOUBLE AS dep_delay,
       cell['dep_delay_new']::DOUBLE AS dep_delay_new,
       cell['crs_arr_time']::INT AS crs_arr_time,
       cell['arr_time']::INT AS arr_time,
       cell['arr_delay']::DOUBLE AS arr_delay,
       cell['arr_delay_new']::DOUBLE AS arr_delay_new,
       cell['cancelled']::DOUBLE AS cancelled,
       cell['cancellation_code'] AS cancellation_code,
       cell['diverted']::DOUBLE AS diverted,
       cell['crs_elapsed_time']::DOUBLE AS crs_elapsed_time,
       cell['taxi_out']::DOUBLE AS taxi_out,
       cell['air_time']::DOUBLE AS air_time,
       cell['distance']::DOUBLE AS distance,
       cell['carrier_delay']::DOUBLE AS carrier_delay,
       cell['weather_delay']::DOUBLE AS weather_delay,
       cell['nas_delay']::DOUBLE AS nas_delay,
       cell['security_delay']::DOUBLE AS security_delay,
       cell['late_aircraft_delay']::DOUBLE AS late_aircraft_delay
FROM report_records
WHERE family = 'delay'
