SELECT *
FROM flights
QUALIFY row_number() OVER (
    PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest ORDER BY landed_at DESC, record_id DESC
) = 1
