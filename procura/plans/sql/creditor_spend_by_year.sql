WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, creditor, CAST(year(doc_date AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS lines,
       sum(amount) AS amount, count(DISTINCT order_no) AS orders
FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002'
GROUP BY ALL
