WITH known AS (
  SELECT * FROM ledger
  WHERE modified_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND doc_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
),
b AS (
  SELECT company_code, order_no, item,
         coalesce(sum(CASE WHEN subtype IN ('A', 'J') THEN CAST(-units AS DECIMAL(38, 10)) END), 0) AS received_units,
         coalesce(sum(CASE WHEN subtype IN ('T', 'Q') THEN CAST(units AS DECIMAL(38, 10)) END), 0) AS invoiced_units
  FROM known WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')
  GROUP BY ALL
)
SELECT company_code, order_no, item, CAST(received_units AS DOUBLE) AS received_units,
       CAST(invoiced_units AS DOUBLE) AS invoiced_units, CAST(received_units - invoiced_units AS DOUBLE) AS open_units
FROM b WHERE round(received_units - invoiced_units, 3) <> 0
