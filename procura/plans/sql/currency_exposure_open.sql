WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
b AS (
  SELECT company_code, order_no, item,
         coalesce(sum(CASE WHEN subtype IN ('A', 'J') THEN -units END), 0.0) AS r,
         coalesce(sum(CASE WHEN subtype IN ('A', 'J') THEN -amount_cur END), 0.0) AS rv,
         coalesce(sum(CASE WHEN subtype IN ('T', 'Q') THEN units END), 0.0) AS i
  FROM cur
  WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')
  GROUP BY ALL
)
SELECT b.company_code, h.currency, count(*) AS items, sum((r - i) * rv / r) AS open_value
FROM b LEFT JOIN order_headers h ON h.company_code = b.company_code AND h.order_no = b.order_no
WHERE r <> 0 AND round(r - i, 3) <> 0
GROUP BY ALL
