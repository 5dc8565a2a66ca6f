-- uses: domestic_segments
WITH served AS (
    SELECT DISTINCT unique_carrier, origin, dest, make_date(year, month, 1) AS first_day,
           year * 12 + month - dense_rank() OVER (PARTITION BY unique_carrier, origin, dest ORDER BY year, month) AS run
    FROM domestic_segments
    WHERE unique_carrier IS NOT NULL AND passengers > 0
), runs AS (
    SELECT unique_carrier, origin, dest, (max(first_day) + INTERVAL 1 MONTH)::DATE AS suspended_from,
           lead(min(first_day)) OVER (PARTITION BY unique_carrier, origin, dest ORDER BY run) AS resumed_in,
           count(*)::INT AS months_served_before,
           (SELECT (max(make_date(year, month, 1)) + INTERVAL 1 MONTH)::DATE FROM segments) AS end_of_time
    FROM served
    GROUP BY unique_carrier, origin, dest, run
)
SELECT unique_carrier, origin, dest, suspended_from,
       date_diff('month', suspended_from, coalesce(resumed_in, end_of_time))::INT AS months_out,
       resumed_in, months_served_before
FROM runs
WHERE months_out >= 2 AND months_served_before >= 3
