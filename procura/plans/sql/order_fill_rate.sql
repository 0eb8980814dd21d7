WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, creditor,
       coalesce(sum(CASE WHEN kind = 'B' THEN -units END), 0.0) AS ordered_units,
       coalesce(sum(CASE WHEN kind IN ('N', 'X') THEN -units END), 0.0) AS received_units,
       CASE WHEN coalesce(sum(CASE WHEN kind = 'B' THEN -units END), 0.0) <> 0
            THEN coalesce(sum(CASE WHEN kind IN ('N', 'X') THEN -units END), 0.0) / sum(CASE WHEN kind = 'B' THEN -units END) END AS fill_rate
FROM cur WHERE account = '   300002' AND subtype = 'A' AND kind IN ('B', 'N', 'X')
GROUP BY ALL
