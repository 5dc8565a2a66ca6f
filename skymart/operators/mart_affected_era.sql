-- uses: counted_fact, monthly_epidemic
SELECT f.* EXCLUDE (equal_rows, complete, copy), o.covidyear, o.covidmonth, o.state,
       o.cases AS originstatecases, o.deaths AS originstatedeaths, o.newcases AS originstatenewcases,
       o.newdeaths AS originstatenewdeaths, o.vaccadmin AS originstatevaccadmin,
       d.cases AS deststatecases, d.deaths AS deststatedeaths, d.newcases AS deststatenewcases,
       d.newdeaths AS deststatenewdeaths, d.vaccadmin AS deststatevaccadmin
FROM (SELECT *, unnest(range(equal_rows)) AS copy FROM counted_fact) f
JOIN monthly_epidemic o ON o.covidyear = f.year AND o.covidmonth = f.month AND o.state = f.origin_state_abr
JOIN monthly_epidemic d ON d.covidyear = f.year AND d.covidmonth = f.month AND d.state = f.dest_state_abr
WHERE f.year IN (2020, 2021) AND complete
