-- uses: dated_series
SELECT year(day)::INT AS covidyear, month(day)::INT AS covidmonth, state,
       sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths, sum(new_cases)::BIGINT AS newcases,
       sum(new_deaths)::BIGINT AS newdeaths, sum(vaccines_administered)::BIGINT AS vaccadmin
FROM dated_series
GROUP BY ALL
