WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT id, company_code,
       CASE WHEN account <> '   300002' THEN 'other'
            WHEN kind = 'B' AND subtype IN ('A', 'J') THEN 'order'
            WHEN kind IN ('N', 'X') AND subtype IN ('A', 'J') THEN 'receipt'
            WHEN kind IN ('N', 'X') AND subtype IN ('T', 'Q') THEN 'invoice' ELSE 'other' END AS row_class,
       CASE WHEN account = '   300002' AND kind IN ('B', 'N', 'X') AND subtype IN ('A', 'J') THEN subtype END AS direction,
       order_no, item, creditor, units
FROM cur
