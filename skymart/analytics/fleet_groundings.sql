WITH last_legs AS (
    SELECT *
    FROM flights
    WHERE cancelled = 0 AND tail_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time DESC NULLS LAST, record_id DESC) = 1
), pauses AS (
    SELECT *, lead(fl_date) OVER (PARTITION BY tail_num ORDER BY fl_date) AS returned_on,
           (SELECT max(fl_date) FROM flights) AS last_day
    FROM last_legs
)
SELECT tail_num, fl_date AS last_flown, coalesce(returned_on - fl_date - 1, last_day - fl_date)::INT AS idle_days,
       returned_on, dest AS parked_at, op_unique_carrier
FROM pauses
WHERE idle_days >= 60
