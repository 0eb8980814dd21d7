WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
uses AS (
  SELECT 'ledger' AS source, company_code, vat_code FROM cur
  UNION ALL SELECT 'order_lines', company_code, vat_code FROM order_lines
  UNION ALL SELECT 'supplier_items', company_code, purchase_vat_code FROM supplier_items
)
SELECT source, company_code, vat_code, count(*) AS uses FROM uses u
WHERE vat_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vat_codes v WHERE v.company_code = u.company_code AND v.code = u.vat_code)
GROUP BY ALL
