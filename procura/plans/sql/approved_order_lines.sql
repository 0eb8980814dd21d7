WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT o.id, o.company_code, o.order_no, o.item, o.subtype AS direction, o.entry_guid, s.supplier_item,
       CASE WHEN coalesce(l.unit_factor, 0) <> 0 THEN l.unit_factor WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END AS factor,
       -o.units AS ordered_units,
       -o.units / (CASE WHEN coalesce(l.unit_factor, 0) <> 0 THEN l.unit_factor WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END) AS ordered_packs,
       -o.amount_cur AS amount, o.vat_amount, coalesce(l.price, 0.0) AS price, o.vat_code,
       v.percent AS vat_percent, v.kind AS vat_kind, o.currency, o.rate
FROM cur o
JOIN order_lines l ON l.company_code = o.company_code AND l.order_no = o.order_no AND l.line_no = o.line_no
JOIN vat_codes v ON v.company_code = o.company_code AND v.code = o.vat_code
JOIN supplier_items s ON s.company_code = o.company_code AND s.item = o.item AND s.creditor = o.creditor
WHERE o.kind = 'B' AND o.subtype IN ('A', 'J') AND o.free_field IN ('B', 'D', 'L') AND o.version = 'MRP'
  AND o.checked = 1 AND o.reviewed = 1 AND o.account = '   300002'
