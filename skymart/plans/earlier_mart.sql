-- The mart of the reports that landed before July 2021.
WITH flights AS (SELECT * FROM main.flights WHERE landed_at < TIMESTAMP '2021-07-01'),
     segments AS (SELECT * FROM main.segments WHERE landed_at < TIMESTAMP '2021-07-01')
SELECT * FROM (
-- inline: published_mart
)
