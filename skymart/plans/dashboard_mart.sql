-- The mart as a table over its CSV files returns it: 32-bit measures, and null for empty text.
-- uses: published_mart
SELECT nullif(op_unique_carrier, '') AS op_unique_carrier, COLUMNS('_delay$')::FLOAT,
       nullif(dest_state_nm, '') AS dest_state_nm, nullif(origin_state_nm, '') AS origin_state_nm, year, month,
       nullif(unique_carrier_name, '') AS unique_carrier_name,
       COLUMNS('^(passengers|seats|occupancy_ratio|freight|mail|distance)$')::FLOAT, data_source, carrier_origin,
       nullif(dest_state_abr, '') AS dest_state_abr, nullif(origin_state_abr, '') AS origin_state_abr,
       covidyear, covidmonth, nullif(state, '') AS state, COLUMNS('^(origin|dest)state')::FLOAT
FROM published_mart
