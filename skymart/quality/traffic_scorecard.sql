WITH flagged AS (
    SELECT unique_carrier, year, month,
           passengers + seats + freight + mail + distance IS NULL AS missing,
           passengers < 0 OR seats < 0 OR freight < 0 OR mail < 0 OR distance < 0 AS negative,
           passengers > seats AS overfull,
           coalesce(data_source, '') NOT IN ('DU', 'DF', 'IU', 'IF') AS unknown,
           data_source IN ('DU', 'DF') AND unique_carrier || unique_carrier_name || origin_state_abr || origin_state_nm
               || dest_state_abr || dest_state_nm IS NULL AS keyless
    FROM segments
), different AS (
    SELECT unique_carrier, year, month, count(*) AS different_rows
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM segments)
    GROUP BY ALL
)
SELECT f.unique_carrier, f.year, f.month, count(*) AS segment_rows,
       count(*) FILTER (missing) AS missing_measure, count(*) FILTER (negative) AS negative_measure,
       count(*) FILTER (overfull) AS over_capacity, count(*) FILTER (unknown) AS unknown_source,
       count(*) FILTER (keyless) AS missing_key,
       count(*) FILTER (missing OR negative OR overfull OR unknown OR keyless) AS faulty_rows,
       count(*) - max(different_rows) AS repeated_rows
FROM flagged f
JOIN different d ON d.unique_carrier IS NOT DISTINCT FROM f.unique_carrier AND d.year = f.year AND d.month = f.month
GROUP BY ALL
