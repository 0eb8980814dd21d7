WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
r AS (
  SELECT c.company_code, c.order_no, c.item, c.kind, c.subtype, -c.units AS u,
         CASE WHEN coalesce(coalesce(le.unit_factor, CASE WHEN le.id IS NULL THEN ll.unit_factor END), 0) <> 0
              THEN coalesce(le.unit_factor, CASE WHEN le.id IS NULL THEN ll.unit_factor END)
              WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END AS f
  FROM cur c
  JOIN supplier_items s ON s.company_code = c.company_code AND s.item = c.item AND s.creditor = c.creditor
  LEFT JOIN order_lines le ON le.company_code = c.company_code AND le.order_no = c.order_no AND le.line_guid = c.entry_guid
  LEFT JOIN order_lines ll ON ll.company_code = c.company_code AND ll.order_no = c.order_no AND ll.line_guid = c.linked_guid
  WHERE c.kind IN ('B', 'N', 'X') AND c.subtype IN ('A', 'J') AND c.account = '   300002'
)
SELECT company_code, order_no, item,
       coalesce(sum(CASE WHEN kind IN ('N', 'X') AND subtype = 'A' THEN u / f END), 0.0) AS received_packs,
       coalesce(sum(CASE WHEN kind IN ('N', 'X') AND subtype = 'J' THEN u / f END), 0.0) AS returned_packs,
       coalesce(sum(CASE WHEN kind IN ('N', 'X') AND subtype = 'A' THEN u END), 0.0) AS received_units,
       coalesce(sum(CASE WHEN kind IN ('N', 'X') AND subtype = 'J' THEN u END), 0.0) AS returned_units,
       coalesce(sum(CASE WHEN kind = 'B' THEN u / f END), 0.0) AS ordered_packs,
       coalesce(sum(CASE WHEN kind = 'B' THEN u END), 0.0) AS ordered_units
FROM r GROUP BY ALL
