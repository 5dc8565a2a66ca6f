-- uses: trade_names
SELECT source, code, legal_name, trade_name, count(*) AS uses
FROM (
    SELECT 'lookup' AS source, code, description AS legal_name FROM carriers
    UNION ALL
    SELECT 'traffic', unique_carrier, unique_carrier_name FROM segments
)
LEFT JOIN trade_names USING (legal_name)
GROUP BY ALL
