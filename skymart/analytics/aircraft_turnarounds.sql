-- uses: numbered_legs
SELECT a.dest AS airport, year(a.fl_date)::INT AS year, month(a.fl_date)::INT AS month, count(*) AS turnarounds,
       avg(b.planned_dep - a.planned_arr) AS planned_minutes,
       avg(b.planned_dep - a.planned_arr + b.dep_minutes - a.arr_minutes) AS actual_minutes,
       count(*) FILTER (a.arr_minutes >= 15) AS late_inbound,
       count(*) FILTER (a.arr_minutes >= 15 AND b.dep_minutes < 15) AS recovered
FROM numbered_legs a
JOIN numbered_legs b ON b.tail_num = a.tail_num AND b.fl_date = a.fl_date AND b.leg = a.leg + 1
WHERE a.dest = b.origin AND a.planned_arr >= a.planned_dep AND b.planned_dep > a.planned_arr
GROUP BY ALL
