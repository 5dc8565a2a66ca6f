-- uses: clocked_flights
WITH days AS (
    SELECT f.origin, f.fl_date, count(*) AS flights, count(*) FILTER (f.cancelled = 1 OR dep_minutes >= 15) AS disrupted
    FROM flights f
    LEFT JOIN clocked_flights USING (record_id)
    GROUP BY ALL
), compared AS (
    SELECT d.*, sum(p.flights)::BIGINT AS prior_flights, sum(p.disrupted)::BIGINT AS prior_disrupted
    FROM days d
    JOIN days p ON p.origin = d.origin AND d.fl_date - p.fl_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, disrupted / flights AS rate
FROM compared
WHERE disrupted >= 2 AND prior_flights >= 10 AND disrupted * prior_flights > 2 * prior_disrupted * flights
