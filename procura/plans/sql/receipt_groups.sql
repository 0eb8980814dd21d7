WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
latest AS (
  SELECT l.company_code, l.order_no, l.item, CASE WHEN l.packs < 0 THEN 'J' ELSE 'A' END AS direction, l.price
  FROM order_lines l
  WHERE l.packs <> 0
    AND EXISTS (SELECT 1 FROM order_headers h WHERE h.company_code = l.company_code AND h.order_no = l.order_no)
  QUALIFY row_number() OVER (PARTITION BY l.company_code, l.order_no, l.item, CASE WHEN l.packs < 0 THEN 'J' ELSE 'A' END
                             ORDER BY l.id DESC) = 1
),
rows AS (
  SELECT r.company_code, r.order_no, r.subtype AS direction, r.item, r.units,
         CASE WHEN coalesce(ll.unit_factor, 0) <> 0 THEN ll.unit_factor WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END AS f,
         coalesce(ll.price, lt.price) AS p
  FROM cur r
  JOIN order_headers h ON h.company_code = r.company_code AND h.order_no = r.order_no
  JOIN articles a ON a.company_code = r.company_code AND a.item = r.item
  JOIN vat_codes v ON v.company_code = r.company_code AND v.code = r.vat_code
  JOIN latest lt ON lt.company_code = r.company_code AND lt.order_no = r.order_no AND lt.item = r.item AND lt.direction = r.subtype
  JOIN supplier_items s ON s.company_code = r.company_code AND s.item = r.item AND s.creditor = r.creditor
  LEFT JOIN order_lines ll ON ll.line_guid = r.linked_guid
  WHERE r.kind IN ('N', 'X') AND r.subtype IN ('A', 'J') AND r.account = '   300002' AND r.units <> 0
)
SELECT company_code, order_no, direction, item, sum(-units / f) AS received_packs, sum(-units) AS received_units,
       sum(p * -units) / sum(-units) AS item_price
FROM rows GROUP BY ALL HAVING sum(units) <> 0
