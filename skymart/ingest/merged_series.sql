-- uses: state_days, current_series
WITH stored AS (
    SELECT day AS date, state, [cases, deaths, new_cases, new_deaths, vaccines_administered] AS before FROM state_days
), changes AS (
    SELECT date, state, [cases, deaths, new_cases, new_deaths, vaccines_administered] AS after FROM current_series
)
SELECT date, state, figures[1] AS cases, figures[2] AS deaths, figures[3] AS new_cases, figures[4] AS new_deaths,
       figures[5] AS vaccines_administered,
       CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'kept'
            WHEN before IS DISTINCT FROM after THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, coalesce(after, before) AS figures FROM stored FULL JOIN changes USING (date, state))
