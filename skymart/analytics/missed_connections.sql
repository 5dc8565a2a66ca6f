-- uses: timed_flights
SELECT i.dest AS airport, i.op_unique_carrier, year(i.fl_date)::INT AS year, month(i.fl_date)::INT AS month,
       count(*) AS connections,
       count(*) FILTER (o.planned_dep - i.planned_arr + o.dep_minutes - i.arr_minutes < 30) AS missed,
       missed / connections AS missed_share
FROM timed_flights i
JOIN timed_flights o ON o.op_unique_carrier = i.op_unique_carrier AND o.fl_date = i.fl_date AND o.origin = i.dest
WHERE o.dest <> i.origin AND i.planned_arr >= i.planned_dep AND o.planned_dep - i.planned_arr BETWEEN 45 AND 180
GROUP BY 1, 2, 3, 4
