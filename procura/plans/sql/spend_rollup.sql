WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
i AS (SELECT company_code, creditor, CAST(year(doc_date AT TIME ZONE 'UTC') AS INTEGER) AS year, amount FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002')
SELECT 3 AS level, company_code, creditor, year, count(*) AS lines, sum(amount) AS amount FROM i GROUP BY company_code, creditor, year
UNION ALL
SELECT 2, company_code, creditor, NULL, count(*), sum(amount) FROM i GROUP BY company_code, creditor
UNION ALL
SELECT 1, company_code, NULL, NULL, count(*), sum(amount) FROM i GROUP BY company_code
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), sum(amount) FROM i
