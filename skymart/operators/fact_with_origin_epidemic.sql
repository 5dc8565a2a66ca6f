-- uses: route_month_fact, monthly_epidemic
SELECT f.*, cases AS originstatecases, deaths AS originstatedeaths, newcases AS originstatenewcases,
       newdeaths AS originstatenewdeaths, vaccadmin AS originstatevaccadmin, state IS NOT NULL AS has_origin_series
FROM route_month_fact f
LEFT JOIN monthly_epidemic ON covidyear = year AND covidmonth = month AND state = origin_state_abr
WHERE year IN (2020, 2021)
