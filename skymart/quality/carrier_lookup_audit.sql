-- uses: trade_names
WITH counts AS (
    SELECT used AS code,
           (SELECT count(*) FROM flights WHERE op_unique_carrier = used) AS flight_rows,
           (SELECT count(*) FROM segments WHERE unique_carrier = used) AS segment_rows,
           (SELECT count(*) FROM carriers c WHERE c.code = used) AS lookup_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM carriers) c WHERE c.code = used) AS descriptions,
           (SELECT count(DISTINCT trade_name) FROM segments JOIN trade_names ON legal_name = unique_carrier_name
            WHERE unique_carrier = used) AS traffic_names
    FROM (SELECT op_unique_carrier AS used FROM flights UNION SELECT unique_carrier FROM segments)
    WHERE used IS NOT NULL
)
SELECT *, CASE WHEN lookup_rows = 0 THEN 'missing' WHEN descriptions > 1 THEN 'ambiguous'
               WHEN lookup_rows > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM counts
