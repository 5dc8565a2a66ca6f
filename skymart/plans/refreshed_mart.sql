-- The mart, with a mark on the months for which any report landed from July 2021 on.
-- uses: published_mart
SELECT m.*, EXISTS (
    SELECT 1
    FROM (SELECT year, month, landed_at FROM flights UNION ALL SELECT year, month, landed_at FROM segments) r
    WHERE r.year = m.year AND r.month = m.month AND r.landed_at >= TIMESTAMP '2021-07-01'
) AS refreshed
FROM published_mart m
