-- uses: domestic_segments
SELECT unique_carrier, year, month, count(*) AS segment_rows, avg(passengers / seats) AS mean_of_ratios,
       sum(passengers) / sum(seats) AS seat_load_factor,
       sum(passengers * distance) FILTER (distance > 0) AS passenger_miles,
       sum(seats * distance) FILTER (distance > 0) AS seat_miles, passenger_miles / seat_miles AS mile_load_factor
FROM domestic_segments
WHERE seats > 0 AND passengers IS NOT NULL
GROUP BY unique_carrier, year, month
