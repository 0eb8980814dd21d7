-- Brute force: the open items recomputed at every one of the 96 month-end cuts.
WITH cuts AS (
  SELECT strftime(m, '%Y-%m') AS month, (m + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS cut
  FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)
),
known AS (
  SELECT c.month, l.* FROM cuts c JOIN ledger l ON l.modified_at < c.cut AND l.doc_date < c.cut
  QUALIFY row_number() OVER (PARTITION BY c.month, l.id ORDER BY l.modified_at DESC) = 1
),
b AS (
  SELECT month, company_code, order_no, item, sum(CAST(-units AS DECIMAL(38, 10))) AS open_units
  FROM known WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')
  GROUP BY ALL
)
SELECT company_code, month, count(*) AS open_items, CAST(sum(open_units) AS DOUBLE) AS open_units
FROM b WHERE round(open_units, 3) <> 0 GROUP BY ALL
