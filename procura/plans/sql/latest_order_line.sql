SELECT l.company_code, l.order_no, l.item, CASE WHEN l.packs < 0 THEN 'J' ELSE 'A' END AS direction,
       l.id, l.unit_factor, l.packs, l.price, l.net, l.gross, l.vat_code, l.line_text
FROM order_lines l
WHERE l.packs <> 0
  AND EXISTS (SELECT 1 FROM order_headers h WHERE h.company_code = l.company_code AND h.order_no = l.order_no)
QUALIFY row_number() OVER (PARTITION BY l.company_code, l.order_no, l.item, CASE WHEN l.packs < 0 THEN 'J' ELSE 'A' END
                           ORDER BY l.id DESC) = 1
