-- uses: counted_fact, monthly_epidemic
WITH judged AS (
    SELECT year, month, coalesce(passengers, 0) AS carried,
           CASE WHEN year NOT BETWEEN 2018 AND 2021 THEN 'outside_years' WHEN year <= 2019 THEN 'baseline'
                WHEN o.state IS NULL AND d.state IS NULL THEN 'no_series_both'
                WHEN o.state IS NULL THEN 'no_series_origin' WHEN d.state IS NULL THEN 'no_series_dest'
                WHEN NOT complete THEN 'null_fact' ELSE 'enriched' END AS outcome,
           CASE outcome WHEN 'baseline' THEN 1 WHEN 'enriched' THEN equal_rows ELSE 0 END AS yielded
    FROM counted_fact
    LEFT JOIN monthly_epidemic o ON o.covidyear = year AND o.covidmonth = month AND o.state = origin_state_abr
    LEFT JOIN monthly_epidemic d ON d.covidyear = year AND d.covidmonth = month AND d.state = dest_state_abr
)
SELECT year, month, outcome, count(*) AS fact_rows, sum(yielded)::BIGINT AS mart_rows,
       sum(carried) AS fact_passengers, sum(carried * yielded) AS mart_passengers
FROM judged
GROUP BY ALL
