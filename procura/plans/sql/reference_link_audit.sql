WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
used AS (
  SELECT 'ledger.order_no' AS link, company_code AS company, order_no AS v FROM cur
  UNION ALL SELECT 'order_lines.order_no' AS link, company_code AS company, order_no AS v FROM order_lines
  UNION ALL SELECT 'payment_terms.order_no' AS link, company_code AS company, order_no AS v FROM payment_terms
  UNION ALL SELECT 'ledger.item' AS link, company_code AS company, item AS v FROM cur
  UNION ALL SELECT 'order_lines.item' AS link, company_code AS company, item AS v FROM order_lines
  UNION ALL SELECT 'supplier_items.item' AS link, company_code AS company, item AS v FROM supplier_items
  UNION ALL SELECT 'ledger.vat_code' AS link, company_code AS company, vat_code AS v FROM cur
  UNION ALL SELECT 'order_lines.vat_code' AS link, company_code AS company, vat_code AS v FROM order_lines
  UNION ALL SELECT 'supplier_items.purchase_vat_code' AS link, company_code AS company, purchase_vat_code AS v FROM supplier_items
  UNION ALL SELECT 'ledger.linked_guid' AS link, company_code AS company, linked_guid AS v FROM cur
  UNION ALL SELECT 'journal_entries.journal' AS link, company_code AS company, journal AS v FROM journal_entries
  UNION ALL SELECT 'captured_invoices.employee' AS link, '' AS company, employee AS v FROM captured_invoices
),
targets AS (
  SELECT 'ledger.order_no' AS link, company_code AS company, order_no AS v FROM order_headers
  UNION ALL SELECT 'order_lines.order_no' AS link, company_code AS company, order_no AS v FROM order_headers
  UNION ALL SELECT 'payment_terms.order_no' AS link, company_code AS company, order_no AS v FROM order_headers
  UNION ALL SELECT 'ledger.item' AS link, company_code AS company, item AS v FROM articles
  UNION ALL SELECT 'order_lines.item' AS link, company_code AS company, item AS v FROM articles
  UNION ALL SELECT 'supplier_items.item' AS link, company_code AS company, item AS v FROM articles
  UNION ALL SELECT 'ledger.vat_code' AS link, company_code AS company, code AS v FROM vat_codes
  UNION ALL SELECT 'order_lines.vat_code' AS link, company_code AS company, code AS v FROM vat_codes
  UNION ALL SELECT 'supplier_items.purchase_vat_code' AS link, company_code AS company, code AS v FROM vat_codes
  UNION ALL SELECT 'ledger.linked_guid' AS link, company_code AS company, line_guid AS v FROM order_lines
  UNION ALL SELECT 'journal_entries.journal' AS link, company_code AS company, journal AS v FROM journals
  UNION ALL SELECT 'captured_invoices.employee' AS link, '' AS company, employee AS v FROM employee_companies
),
exact AS (SELECT DISTINCT link, company, v FROM targets),
loose AS (SELECT DISTINCT link, company, lower(rtrim(v, ' ')) AS v FROM targets)
SELECT u.link, nullif(u.company, '') AS company_code, count(*) AS used, count(e.v) AS exact,
       count(*) FILTER (e.v IS NULL AND l.v IS NOT NULL) AS loose, count(*) FILTER (l.v IS NULL) AS missing
FROM used u
LEFT JOIN exact e ON e.link = u.link AND e.company = u.company AND e.v = u.v
LEFT JOIN loose l ON l.link = u.link AND l.company = u.company AND l.v = lower(rtrim(u.v, ' '))
WHERE u.v IS NOT NULL GROUP BY ALL
