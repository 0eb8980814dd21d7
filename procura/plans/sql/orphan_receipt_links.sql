WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
j AS (
  SELECT r.id, r.company_code, r.order_no, r.item, r.linked_guid, l.line_guid AS found,
         l.company_code AS l_co, l.order_no AS l_po, l.item AS l_item
  FROM cur r LEFT JOIN order_lines l ON l.line_guid = r.linked_guid
  WHERE r.kind IN ('N', 'X') AND r.subtype IN ('A', 'J') AND r.linked_guid IS NOT NULL
)
SELECT id, company_code, order_no, item, linked_guid,
       CASE WHEN found IS NULL THEN 'missing'
            WHEN NOT coalesce(l_co = company_code AND l_po = order_no, false) THEN 'other_order'
            ELSE 'other_item' END AS status
FROM j
WHERE found IS NULL OR NOT coalesce(l_co = company_code AND l_po = order_no, false) OR NOT coalesce(l_item = item, false)
