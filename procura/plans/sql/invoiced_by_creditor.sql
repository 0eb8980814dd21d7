WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, order_no, creditor, item,
       coalesce(sum(CASE WHEN (units >= 0 AND origin <> 'R') OR (units < 0 AND origin = 'R') THEN units END), 0.0) AS invoiced_units,
       coalesce(sum(CASE WHEN (units < 0 AND origin <> 'R') OR (units >= 0 AND origin = 'R') THEN units END), 0.0) AS returns_units,
       sum(amount_cur) AS amount_cur,
       sum(CASE WHEN rate <> 0 THEN vat_amount / rate END) AS vat_home
FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002'
GROUP BY ALL
