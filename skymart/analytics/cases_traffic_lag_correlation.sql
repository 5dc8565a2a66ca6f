-- uses: recovery_index, monthly_epidemic
WITH lagged AS (
    SELECT *, unnest(range(-3, 4))::INT AS lag_months FROM recovery_index WHERE level = 'state'
)
SELECT name AS state, lag_months, count(newcases) AS pairs,
       CASE WHEN pairs >= 3 AND count(DISTINCT newcases) > 1
           AND count(DISTINCT recovery) FILTER (newcases IS NOT NULL) > 1
            THEN corr(newcases, recovery) END AS correlation
FROM lagged
LEFT JOIN monthly_epidemic e
       ON e.state = name AND covidyear * 12 + covidmonth = year * 12 + month - lag_months
      AND covidyear IN (2020, 2021) AND recovery IS NOT NULL
GROUP BY name, lag_months
