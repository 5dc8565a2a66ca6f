-- uses: revision_history
WITH days AS (
    SELECT state, date, max(version) AS versions,
           first(new_cases ORDER BY version) AS first_cases, last(new_cases ORDER BY version) AS current_cases,
           first(new_deaths ORDER BY version) AS first_deaths, last(new_deaths ORDER BY version) AS current_deaths
    FROM revision_history
    GROUP BY ALL
)
SELECT state, year(date)::INT AS year, month(date)::INT AS month,
       count(*) AS days_reported, count(*) FILTER (versions > 1) AS days_revised,
       sum(first_cases)::BIGINT AS first_new_cases, sum(current_cases)::BIGINT AS current_new_cases,
       sum(first_deaths)::BIGINT AS first_new_deaths, sum(current_deaths)::BIGINT AS current_new_deaths
FROM days
GROUP BY ALL
