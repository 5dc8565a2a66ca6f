-- uses: domestic_segments, trade_names
SELECT sum(passengers) AS passengers, sum(seats) AS seats, avg(passengers / nullif(seats, 0)) AS occupancy_ratio,
       sum(freight) AS freight, sum(mail) AS mail, avg(distance) AS distance,
       unique_carrier, trade_name AS unique_carrier_name,
       origin_state_abr, origin_state_nm, dest_state_abr, dest_state_nm, year, month, data_source,
       CASE data_source WHEN 'DU' THEN 'Domestic US Carriers Only'
           ELSE 'Domestic Foreign Carriers' END AS carrier_origin
FROM domestic_segments s
LEFT JOIN trade_names ON legal_name = s.unique_carrier_name
GROUP BY ALL
