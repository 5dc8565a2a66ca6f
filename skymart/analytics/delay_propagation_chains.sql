-- uses: numbered_legs
WITH inheriting AS (
    SELECT b.*, b.leg - row_number() OVER (PARTITION BY b.tail_num, b.fl_date ORDER BY b.leg) AS chain
    FROM numbered_legs a
    JOIN numbered_legs b ON b.tail_num = a.tail_num AND b.fl_date = a.fl_date AND b.leg = a.leg + 1
    WHERE b.late_aircraft_delay > 0 AND b.origin = a.dest AND a.arr_minutes > 0
), chains AS (
    SELECT tail_num, fl_date, min(leg) - 1 AS leg, count(*)::INT AS legs_affected,
           sum(late_aircraft_delay) AS inherited_minutes, last(dest ORDER BY i.leg) AS last_dest
    FROM inheriting i
    GROUP BY tail_num, fl_date, chain
)
SELECT record_id AS root_record_id, tail_num, fl_date, origin AS root_origin, arr_minutes AS root_delay,
       legs_affected, inherited_minutes, last_dest
FROM chains
JOIN numbered_legs USING (tail_num, fl_date, leg)
