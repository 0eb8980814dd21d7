WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, strftime(doc_date AT TIME ZONE 'UTC', '%Y-%m') AS month, vat_code, count(*) AS lines,
       sum(amount) AS amount, sum(vat_amount) AS vat_amount, sum(CASE WHEN rate <> 0 THEN vat_amount / rate END) AS vat_home
FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002'
GROUP BY ALL
