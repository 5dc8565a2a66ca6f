-- The fact rows, each with the number of rows that equal it and whether it is complete.
-- uses: route_month_fact
SELECT *,
       count(*) OVER (PARTITION BY op_unique_carrier, unique_carrier_name, origin_state_abr, origin_state_nm,
                                   dest_state_abr, dest_state_nm, year, month, data_source) AS equal_rows,
       arr_delay + dep_delay + passengers + seats + occupancy_ratio + freight + mail + distance IS NOT NULL
           AND unique_carrier_name || origin_state_abr || dest_state_abr IS NOT NULL AS complete
FROM route_month_fact
