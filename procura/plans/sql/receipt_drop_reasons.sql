WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
r AS (SELECT * FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('A', 'J') AND account = '   300002'),
f AS (
  SELECT r.id, r.company_code, r.order_no, r.item, r.creditor,
    r.order_no IS NULL AS no_order,
    r.order_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.company_code = r.company_code AND h.order_no = r.order_no) AS no_header,
    NOT EXISTS (SELECT 1 FROM articles a WHERE a.company_code = r.company_code AND a.item = r.item) AS no_article,
    NOT EXISTS (SELECT 1 FROM supplier_items s WHERE s.company_code = r.company_code AND s.item = r.item AND s.creditor = r.creditor) AS no_terms,
    NOT EXISTS (SELECT 1 FROM supplier_items s JOIN vat_codes v ON v.company_code = s.company_code AND v.code = s.purchase_vat_code
                WHERE s.company_code = r.company_code AND s.item = r.item AND s.creditor = r.creditor) AS no_vat_any
  FROM r
)
SELECT id, company_code, order_no, item, creditor,
       list_filter([CASE WHEN no_order THEN 'no_order' END, CASE WHEN no_header THEN 'no_header' END,
                    CASE WHEN no_article THEN 'no_article' END, CASE WHEN no_terms THEN 'no_terms' END,
                    CASE WHEN NOT no_terms AND no_vat_any THEN 'no_vat' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE no_order OR no_header OR no_article OR no_terms OR no_vat_any
