WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
b AS (
  SELECT company_code, order_no, item,
         coalesce(sum(CASE WHEN kind = 'B' THEN -units END), 0.0) AS ordered_units,
         coalesce(sum(CASE WHEN kind IN ('N', 'X') THEN -units END), 0.0) AS received_units
  FROM cur
  WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('B', 'N', 'X') AND subtype IN ('A', 'J')
  GROUP BY ALL
)
SELECT company_code, order_no, item, ordered_units, received_units, received_units - ordered_units AS excess_units
FROM b WHERE round(ordered_units, 3) <> 0 AND round(received_units, 3) > round(ordered_units, 3)
