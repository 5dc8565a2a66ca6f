-- Every legal name in the lookup or the traffic reports, with the name it trades under.
SELECT legal_name,
       CASE WHEN contains(legal_name, 'fka') OR contains(legal_name, 'f/k/a')
            THEN string_split_regex(legal_name, ' (fka|f/k/a) ')[1]
            ELSE string_split_regex(legal_name, ' (dba|d/b/a) ')[-1] END AS trade_name
FROM (SELECT description AS legal_name FROM carriers UNION SELECT unique_carrier_name FROM segments)
