-- The epidemic rows with their date as a day; null unless it is a real day written yyyy-MM-dd.
SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
FROM epidemic_daily
