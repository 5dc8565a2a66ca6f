WITH landings AS (
    SELECT 'ontime' AS source, year, month, landed_at FROM flights
    UNION ALL
    SELECT 'traffic', year, month, landed_at FROM segments
), months AS (
    SELECT source, year, month, count(*) AS reports,
           list_sort(list((landed_at::DATE - last_day(make_date(year, month, 1)))::INT)) AS days
    FROM landings
    GROUP BY ALL
)
SELECT source, year, month, reports, days[(reports * 50 + 99) // 100] AS p50, days[(reports * 90 + 99) // 100] AS p90,
       days[(reports * 99 + 99) // 100] AS p99, days[reports] AS p100
FROM months
