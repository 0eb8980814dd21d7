WITH k1 AS (
  SELECT * FROM ledger WHERE modified_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND doc_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
),
k2 AS (
  SELECT * FROM ledger WHERE modified_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND doc_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
),
o1 AS (
  SELECT company_code, order_no, item, sum(CAST(-units AS DECIMAL(38, 10))) AS u FROM k1
  WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')
  GROUP BY ALL HAVING round(sum(CAST(-units AS DECIMAL(38, 10))), 3) <> 0
),
o2 AS (
  SELECT company_code, order_no, item, sum(CAST(-units AS DECIMAL(38, 10))) AS u FROM k2
  WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')
  GROUP BY ALL HAVING round(sum(CAST(-units AS DECIMAL(38, 10))), 3) <> 0
)
SELECT coalesce(o1.company_code, o2.company_code) AS company_code, coalesce(o1.order_no, o2.order_no) AS order_no,
       coalesce(o1.item, o2.item) AS item,
       CASE WHEN o1.u IS NULL THEN 'new' WHEN o2.u IS NULL THEN 'closed' ELSE 'changed' END AS change,
       CAST(o1.u AS DOUBLE) AS open_units_t1, CAST(o2.u AS DOUBLE) AS open_units_t2
FROM o1 FULL OUTER JOIN o2 ON o1.company_code = o2.company_code AND o1.order_no = o2.order_no AND o1.item IS NOT DISTINCT FROM o2.item
WHERE o1.u IS NULL OR o2.u IS NULL OR round(o1.u, 3) <> round(o2.u, 3)
