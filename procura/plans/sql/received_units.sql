WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, order_no, item, sum(-units) AS total_received_units
FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('A', 'J') AND account = '   300002'
GROUP BY ALL
