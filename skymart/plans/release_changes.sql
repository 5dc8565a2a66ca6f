-- Both releases figure by figure, as JSON values in the mart's column order.
-- uses: published_mart, earlier_mart
WITH releases AS (
    SELECT DISTINCT 'old' AS edition, m FROM earlier_mart m
    UNION ALL
    SELECT DISTINCT 'new', m FROM published_mart m
), paired AS (
    SELECT m.op_unique_carrier, m.unique_carrier_name, m.origin_state_abr, m.origin_state_nm, m.dest_state_abr,
           m.dest_state_nm, m.year, m.month, m.data_source,
           any_value(m) FILTER (edition = 'old') AS o, any_value(m) FILTER (edition = 'new') AS n
    FROM releases
    GROUP BY ALL
), compared AS (
    SELECT *, list_filter(
        list_zip(json_keys(to_json(o)), to_json(o) ->> '$.*', to_json(n) ->> '$.*'),
        lambda f: CASE WHEN f[2] IS NOT DISTINCT FROM f[3] THEN false
                       WHEN f[2] IS NULL OR f[3] IS NULL OR f[1] IN ('carrier_origin', 'state') THEN true
                       ELSE abs(f[2]::DOUBLE - f[3]::DOUBLE) > 1e-9 * greatest(1, abs(f[2]::DOUBLE), abs(f[3]::DOUBLE))
                  END
    ) AS differing
    FROM paired
)
SELECT * EXCLUDE (o, n, differing),
       CASE WHEN o IS NULL THEN 'added' WHEN n IS NULL THEN 'removed' ELSE 'restated' END AS change,
       if(change = 'restated', array_to_string(list_transform(differing, lambda f: f[1]), ','), NULL) AS changed_columns,
       o.passengers AS old_passengers, n.passengers AS new_passengers,
       o.arr_delay AS old_arr_delay, n.arr_delay AS new_arr_delay
FROM compared
WHERE o IS NULL OR n IS NULL OR len(differing) > 0
