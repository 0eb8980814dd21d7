WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, item, CAST(year(doc_date AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS lines,
       min(amount_cur / units) AS min_price, max(amount_cur / units) AS max_price,
       CASE WHEN sum(units) <> 0 THEN sum(amount_cur) / sum(units) END AS avg_price
FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002' AND units <> 0
GROUP BY ALL
