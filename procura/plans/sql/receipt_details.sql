WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT r.id, r.company_code, r.order_no, r.item, s.supplier_item,
       CASE WHEN coalesce(l.unit_factor, 0) <> 0 THEN l.unit_factor WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END AS factor,
       CASE WHEN r.subtype = 'A' THEN -r.units / (CASE WHEN coalesce(l.unit_factor, 0) <> 0 THEN l.unit_factor WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END) ELSE 0.0 END AS received_packs,
       CASE WHEN r.subtype = 'J' THEN -r.units / (CASE WHEN coalesce(l.unit_factor, 0) <> 0 THEN l.unit_factor WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END) ELSE 0.0 END AS returned_packs,
       l.net / nullif(l.packs, 0) AS net_per_pack,
       (l.gross - l.net) / nullif(l.packs, 0) AS vat_per_pack,
       l.gross / nullif(l.packs, 0) AS gross_per_pack,
       h.currency, h.rate, l.price, l.vat_code
FROM cur r
JOIN order_headers h ON h.company_code = r.company_code AND h.order_no = r.order_no
JOIN supplier_items s ON s.company_code = r.company_code AND s.item = r.item AND s.creditor = r.creditor
LEFT JOIN order_lines l ON l.line_guid = r.linked_guid AND l.company_code = r.company_code
WHERE r.kind IN ('N', 'X') AND r.subtype IN ('A', 'J') AND r.account = '   300002'
