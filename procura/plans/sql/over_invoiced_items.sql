WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
b AS (
  SELECT company_code, order_no, item,
         coalesce(sum(CASE WHEN subtype IN ('A', 'J') THEN -units END), 0.0) AS received_units,
         coalesce(sum(CASE WHEN subtype IN ('T', 'Q') THEN units END), 0.0) AS invoiced_units,
         coalesce(sum(CASE WHEN subtype IN ('T', 'Q') THEN amount END), 0.0) AS invoiced_amount
  FROM cur
  WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')
  GROUP BY ALL
)
SELECT company_code, order_no, item, received_units, invoiced_units, invoiced_units - received_units AS excess_units,
       invoiced_amount
FROM b WHERE round(invoiced_units, 3) > round(received_units, 3)
