-- uses: recovery_index
WITH months AS (
    SELECT *, make_date(year, month, 1) AS first_day,
           recovery >= 0.75 AND lead(recovery, 1) OVER in_order >= 0.75
               AND lead(recovery, 2) OVER in_order >= 0.75 AS lasts
    FROM recovery_index
    WINDOW in_order AS (PARTITION BY level, name ORDER BY year, month)
), troughs AS (
    SELECT level, name, first(first_day ORDER BY recovery, first_day) AS trough_month, min(recovery) AS trough_recovery
    FROM months
    WHERE recovery IS NOT NULL
    GROUP BY ALL
)
SELECT level, name, trough_month, trough_recovery,
       min(first_day) FILTER (lasts AND first_day > trough_month) AS recovered_month,
       date_diff('month', trough_month, recovered_month)::INT AS months_to_recover,
       sum(baseline) - sum(passengers) AS lost_passengers
FROM troughs
JOIN months USING (level, name)
GROUP BY level, name, trough_month, trough_recovery
