WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
latest AS (
  SELECT l.*, CASE WHEN l.packs < 0 THEN 'J' ELSE 'A' END AS direction
  FROM order_lines l
  WHERE l.packs <> 0
    AND EXISTS (SELECT 1 FROM order_headers h WHERE h.company_code = l.company_code AND h.order_no = l.order_no)
  QUALIFY row_number() OVER (PARTITION BY l.company_code, l.order_no, l.item, direction ORDER BY l.id DESC) = 1
),
combos AS (
  SELECT r.*, s.supplier_item, h.currency AS h_currency, h.rate AS h_rate,
         coalesce(ll.line_text, a.description) AS description, coalesce(ll.vat_code, lt.vat_code) AS line_vat_code,
         coalesce(nullif(ll.unit_factor, 0), nullif(s.pack_size, 0), 1.0) AS f,
         coalesce(nullif(coalesce(ll.unit_factor, lt.unit_factor), 0), nullif(s.pack_size, 0), 1.0) AS w,
         coalesce(ll.price, lt.price) AS p,
         coalesce(ll.net / nullif(ll.packs, 0), lt.net / lt.packs) AS net,
         coalesce((ll.gross - ll.net) / nullif(ll.packs, 0), (lt.gross - lt.net) / lt.packs) AS vat
  FROM cur r
  JOIN (SELECT DISTINCT * FROM order_headers) h ON h.company_code = r.company_code AND h.order_no = r.order_no
  JOIN articles a ON a.company_code = r.company_code AND a.item = r.item
  JOIN vat_codes v ON v.company_code = r.company_code AND v.code = r.vat_code
  JOIN latest lt ON lt.company_code = r.company_code AND lt.order_no = r.order_no AND lt.item = r.item
                AND lt.direction = r.subtype
  JOIN supplier_items s ON s.company_code = r.company_code AND s.item = r.item AND s.creditor = r.creditor
  LEFT JOIN order_lines ll ON ll.line_guid = r.linked_guid AND ll.company_code = r.company_code
  WHERE r.kind IN ('N', 'X') AND r.subtype IN ('A', 'J') AND r.account = '   300002' AND r.units <> 0
)
SELECT company_code, order_no, subtype AS direction, item, max(f) AS factor, sum(-units / f) AS received_packs,
       sum(-amount) AS amount, sum(-vat_amount) AS vat_amount, sum(p * units) / sum(units) AS item_price,
       sum(net * units / w) / nullif(sum(units / w), 0) AS net_per_pack,
       sum(vat * units / w) / nullif(sum(units / w), 0) AS vat_per_pack,
       max(line_vat_code) AS vat_code, max(h_currency) AS currency, max(h_rate) AS rate,
       strftime(max(doc_date) AT TIME ZONE 'UTC', '%Y-%m-%d') AS doc_date,
       strftime(max(due_date) AT TIME ZONE 'UTC', '%Y-%m-%d') AS due_date,
       max(doc_no) AS doc_no, max(coalesce(text, '')) AS text, max(description) AS description,
       max(supplier_item) AS supplier_item, max(project) AS project, max(account) AS account
FROM combos GROUP BY company_code, order_no, subtype, item HAVING sum(units) <> 0
