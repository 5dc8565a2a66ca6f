-- uses: dated_series
SELECT state, day, max(cases) AS cases, max(deaths) AS deaths, max(new_cases) AS new_cases,
       max(new_deaths) AS new_deaths, max(vaccines_administered) AS vaccines_administered,
       max(case_density) AS case_density, max(cdc_transmission_level) AS cdc_transmission_level
FROM dated_series
WHERE state IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
