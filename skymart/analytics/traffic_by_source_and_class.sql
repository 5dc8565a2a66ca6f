SELECT year, month, data_source, class,
       CASE data_source WHEN 'DU' THEN 'Domestic US Carriers Only' WHEN 'DF' THEN 'Domestic Foreign Carriers'
                        WHEN 'IF' THEN 'International Foreign Carriers' WHEN 'IU' THEN 'International US Carriers Only'
       END AS carrier_origin,
       description AS class_description, count(*) AS segment_rows, sum(passengers) AS passengers, sum(seats) AS seats,
       sum(payload) AS payload, sum(freight) AS freight, sum(mail) AS mail
FROM segments
LEFT JOIN service_classes ON code = class
GROUP BY ALL
