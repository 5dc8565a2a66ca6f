-- uses: published_mart
WITH mart AS (
    SELECT DISTINCT *, year <= 2019 AS before, (origin_state_nm, dest_state_nm) AS pair FROM published_mart
)
SELECT op_unique_carrier,
       count(DISTINCT pair) FILTER (before) AS baseline_pairs,
       count(DISTINCT pair) FILTER (NOT before) AS affected_pairs,
       count(DISTINCT pair) - affected_pairs AS pairs_dropped, count(DISTINCT pair) - baseline_pairs AS pairs_added,
       sum(passengers) FILTER (before) AS baseline_passengers,
       sum(passengers) FILTER (NOT before) AS affected_passengers,
       sum(freight) FILTER (before) AS baseline_freight, sum(freight) FILTER (NOT before) AS affected_freight,
       avg(occupancy_ratio) FILTER (before) AS baseline_occupancy,
       avg(occupancy_ratio) FILTER (NOT before) AS affected_occupancy,
       avg(arr_delay) FILTER (before) AS baseline_arr_delay, avg(arr_delay) FILTER (NOT before) AS affected_arr_delay
FROM mart
GROUP BY op_unique_carrier
