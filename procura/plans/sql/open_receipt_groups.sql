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
),
groups AS (
SELECT company_code, order_no, direction, item, sum(-units / f) AS received_packs, sum(-units) AS received_units,
       sum(p * -units) / sum(-units) AS item_price
FROM rows GROUP BY ALL HAVING sum(units) <> 0
),
a AS (
  SELECT o.company_code, o.order_no, o.item, s.supplier_item,
         CASE WHEN coalesce(l.unit_factor, 0) <> 0 THEN l.unit_factor WHEN s.pack_size <> 0 THEN s.pack_size ELSE 1.0 END AS factor,
         o.units, o.amount_cur, o.vat_amount, coalesce(l.price, 0.0) AS price, o.vat_code, o.currency, o.rate
  FROM cur o
  JOIN order_lines l ON l.company_code = o.company_code AND l.order_no = o.order_no AND l.line_no = o.line_no
  JOIN vat_codes v ON v.company_code = o.company_code AND v.code = o.vat_code
  JOIN supplier_items s ON s.company_code = o.company_code AND s.item = o.item AND s.creditor = o.creditor
  WHERE o.kind = 'B' AND o.subtype IN ('A', 'J') AND o.free_field IN ('B', 'D', 'L') AND o.version = 'MRP'
    AND o.checked = 1 AND o.reviewed = 1 AND o.account = '   300002'
),
otot AS (SELECT company_code, order_no, item, supplier_item FROM a GROUP BY ALL),
k AS (SELECT company_code, order_no, item, count(*) AS k FROM otot GROUP BY ALL),
inv AS (
  SELECT company_code, order_no, item, sum(units) AS tot,
         coalesce(sum(CASE WHEN (units >= 0 AND origin <> 'R') OR (units < 0 AND origin = 'R') THEN units END), 0.0) AS inv,
         coalesce(sum(CASE WHEN (units < 0 AND origin <> 'R') OR (units >= 0 AND origin = 'R') THEN units END), 0.0) AS ret
  FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002' GROUP BY ALL
),
rec AS (
  SELECT company_code, order_no, item, sum(-units) AS rec_all
  FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('A', 'J') AND account = '   300002' GROUP BY ALL
),
g AS (
  SELECT g.*, coalesce(k.k, 1) AS k, coalesce(inv.inv, 0.0) AS inv, coalesce(inv.ret, 0.0) AS ret,
         coalesce(inv.tot, 0.0) AS tot, rec.rec_all
  FROM groups g
  LEFT JOIN k ON k.company_code = g.company_code AND k.order_no = g.order_no AND k.item = g.item
  LEFT JOIN inv ON inv.company_code = g.company_code AND inv.order_no = g.order_no AND inv.item = g.item
  LEFT JOIN rec ON rec.company_code = g.company_code AND rec.order_no = g.order_no AND rec.item = g.item
  WHERE g.order_no IS NOT NULL
)
SELECT company_code, order_no, direction, item, received_units,
       CASE WHEN direction = 'A' THEN inv ELSE ret END AS invoiced_units,
       received_units - CASE WHEN direction = 'A' THEN inv ELSE ret END AS open_units
FROM g
WHERE ((direction = 'A' AND round(inv, 3) < k * round(received_units, 3))
    OR (direction = 'J' AND round(ret, 3) > k * round(received_units, 3)))
  AND round(rec_all, 3) <> round(tot, 3)
