-- uses: route_month_fact, mart_affected_era
SELECT * FROM route_month_fact WHERE year IN (2018, 2019)
UNION ALL BY NAME
SELECT * FROM mart_affected_era
