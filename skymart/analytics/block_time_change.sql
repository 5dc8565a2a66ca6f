WITH completed AS (
    SELECT * FROM flights WHERE cancelled = 0 AND diverted = 0 AND crs_elapsed_time + taxi_out + air_time IS NOT NULL
), usual AS (
    SELECT op_unique_carrier, origin, dest, avg(crs_elapsed_time) AS usual_scheduled, avg(taxi_out) AS usual_taxi_out,
           avg(air_time) AS usual_air_time
    FROM completed
    WHERE year IN (2018, 2019)
    GROUP BY ALL
)
SELECT op_unique_carrier, year, month, count(*) AS flights, avg(crs_elapsed_time - usual_scheduled) AS scheduled_change,
       avg(taxi_out - usual_taxi_out) AS taxi_out_change, avg(air_time - usual_air_time) AS air_time_change
FROM completed
JOIN usual USING (op_unique_carrier, origin, dest)
WHERE year IN (2020, 2021)
GROUP BY ALL
