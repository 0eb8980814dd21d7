WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
f AS (
  SELECT c.id, c.company_code, c.kind, c.subtype,
    NOT EXISTS (SELECT 1 FROM companies k WHERE k.company_code = c.company_code) AS u_co,
    c.creditor IS NULL AS no_cr, c.order_no IS NULL AS no_po, (c.rate IS NULL OR c.rate = 0) AS no_rate,
    (c.vat_code IS NULL OR NOT EXISTS (SELECT 1 FROM vat_codes v WHERE v.company_code = c.company_code AND v.code = c.vat_code)) AS u_vat
  FROM cur c
  WHERE c.account = '   300002' AND ((c.kind = 'B' AND c.subtype IN ('A', 'J')) OR (c.kind IN ('N', 'X') AND c.subtype IN ('A', 'J', 'T', 'Q')))
)
SELECT id, company_code, kind, subtype,
       list_filter([CASE WHEN u_co THEN 'unknown_company' END, CASE WHEN no_cr THEN 'no_creditor' END,
                    CASE WHEN no_po THEN 'no_order' END, CASE WHEN no_rate THEN 'no_rate' END,
                    CASE WHEN u_vat THEN 'unknown_vat' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE u_co OR no_cr OR no_po OR no_rate OR u_vat
