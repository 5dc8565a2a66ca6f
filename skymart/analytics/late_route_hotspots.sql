-- uses: clocked_flights
SELECT year, origin, dest, count(*) AS late_flights, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_total
FROM clocked_flights
WHERE arr_minutes >= 15
GROUP BY year, origin, dest
QUALIFY late_flights >= 0.005 * year_total
