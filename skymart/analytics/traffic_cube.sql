-- uses: domestic_segments
SELECT grouping(year, month, unique_carrier, origin_state_abr)::INT AS rolled_up,
       year, month, unique_carrier, origin_state_abr,
       sum(passengers) AS passengers, sum(seats) AS seats, sum(freight) AS freight, sum(mail) AS mail,
       count(DISTINCT (origin, dest)) AS routes, avg(passengers / nullif(seats, 0)) AS occupancy_ratio
FROM domestic_segments
GROUP BY CUBE (year, month, unique_carrier, origin_state_abr)
HAVING count(*) > 0
