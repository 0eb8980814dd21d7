WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT o.id, o.company_code, o.order_no, o.item, o.creditor, -o.units AS ordered_units, o.doc_date,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(o.doc_date)) / 86400000000.0) AS INTEGER) AS days_open
FROM cur o
WHERE o.account = '   300002' AND o.kind = 'B' AND o.subtype IN ('A', 'J') AND o.free_field IN ('B', 'D', 'L')
  AND o.version = 'MRP' AND o.checked = 1 AND o.reviewed = 1
  AND NOT EXISTS (SELECT 1 FROM cur r WHERE r.account = '   300002' AND r.kind IN ('N', 'X') AND r.subtype IN ('A', 'J')
                  AND r.company_code = o.company_code AND r.order_no = o.order_no AND r.item = o.item)
