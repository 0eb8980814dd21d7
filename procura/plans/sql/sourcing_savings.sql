WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
p AS (
  SELECT company_code, item, year(doc_date)::INT AS year, creditor, sum(units) AS u, sum(amount) AS a
  FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002' AND creditor IS NOT NULL AND item IS NOT NULL
  GROUP BY ALL HAVING round(sum(units), 3) > 0 AND round(sum(amount), 2) > 0
),
best AS (SELECT *, row_number() OVER (PARTITION BY company_code, item, year ORDER BY round(a / u, 6), creditor) AS k FROM p)
SELECT company_code, item, year, count(*) AS creditors, sum(u) AS units, sum(a) AS spend, max(creditor) FILTER (k = 1) AS best_creditor,
       max(a / u) FILTER (k = 1) AS best_price, sum(a) - max(a / u) FILTER (k = 1) * sum(u) AS saving
FROM best GROUP BY ALL HAVING count(*) > 1
