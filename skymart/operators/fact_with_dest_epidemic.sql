-- uses: route_month_fact, monthly_epidemic
SELECT f.*, cases AS deststatecases, deaths AS deststatedeaths, newcases AS deststatenewcases,
       newdeaths AS deststatenewdeaths, vaccadmin AS deststatevaccadmin, state IS NOT NULL AS has_dest_series
FROM route_month_fact f
LEFT JOIN monthly_epidemic ON covidyear = year AND covidmonth = month AND state = dest_state_abr
WHERE year IN (2020, 2021)
