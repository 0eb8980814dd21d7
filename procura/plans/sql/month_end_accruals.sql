WITH months AS (SELECT m, m + INTERVAL 1 MONTH AS cut FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)),
known AS (
  SELECT m, l.* FROM months JOIN ledger l ON l.modified_at::TIMESTAMP < cut AND l.doc_date::TIMESTAMP < cut
  QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY modified_at DESC) = 1
),
items AS (
  SELECT m, company_code, creditor, order_no, item,
         sum(-units) FILTER (subtype IN ('A', 'J')) AS r, sum(-amount) FILTER (subtype IN ('A', 'J')) AS a,
         coalesce(sum(units) FILTER (subtype IN ('T', 'Q')), 0) AS i
  FROM known WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q') GROUP BY ALL
),
accrued AS (
  SELECT m, company_code, creditor, count(*) AS items, sum(a * (r - i) / r) AS accrual
  FROM items WHERE round(r, 3) <> 0 AND round(r - i, 3) <> 0 GROUP BY ALL
),
posted AS (
  SELECT m, company_code, creditor, items, accrual, 0.0 AS reversal FROM accrued
  UNION ALL SELECT m + INTERVAL 1 MONTH, company_code, creditor, 0, 0.0, -accrual FROM accrued WHERE m < TIMESTAMP '2026-12-01'
)
SELECT company_code, creditor, strftime(m, '%Y-%m') AS month, sum(items)::BIGINT AS items, sum(accrual) AS accrual, sum(reversal) AS reversal
FROM posted GROUP BY ALL
