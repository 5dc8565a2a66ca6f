-- uses: state_days
SELECT state, year(day)::INT AS year, month(day)::INT AS month, count(*)::INT AS days_reported,
       (last(cases ORDER BY day) FILTER (cases IS NOT NULL))::BIGINT AS cases,
       (last(deaths ORDER BY day) FILTER (deaths IS NOT NULL))::BIGINT AS deaths,
       sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths,
       (last(vaccines_administered ORDER BY day) FILTER (vaccines_administered IS NOT NULL))::BIGINT
           AS vaccines_administered
FROM state_days
GROUP BY ALL
