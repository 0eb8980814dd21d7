WITH listed AS (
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
),
vals AS (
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
),
invoiced AS (
WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, order_no, item, sum(units) AS total_units,
       coalesce(sum(CASE WHEN (units >= 0 AND origin <> 'R') OR (units < 0 AND origin = 'R') THEN units END), 0.0) AS invoiced_units,
       coalesce(sum(CASE WHEN (units < 0 AND origin <> 'R') OR (units >= 0 AND origin = 'R') THEN units END), 0.0) AS returns_units,
       sum(amount_cur) AS amount_cur,
       sum(CASE WHEN rate <> 0 THEN vat_amount / rate END) AS vat_home
FROM cur WHERE kind IN ('N', 'X') AND subtype IN ('T', 'Q') AND account = '   300002'
GROUP BY ALL
),
totals AS (
WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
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
)
SELECT company_code, order_no, item, supplier_item, max(factor) AS factor, sum(-units / factor) AS ordered_packs,
       sum(-units) AS ordered_units, sum(-amount_cur) AS amount, sum(vat_amount) AS vat_amount, max(price) AS price,
       max(vat_code) AS vat_code, max(currency) AS currency, max(rate) AS rate
FROM a GROUP BY ALL
),
terms AS (
SELECT company_code, order_no, max(blocked) AS blocked
FROM payment_terms
WHERE type = 'W' AND status IS NOT NULL AND status <> 'V' AND order_no IS NOT NULL
  AND entry_no IS NULL AND invoice_no IS NULL AND match_id IS NULL AND batch_no = 0
GROUP BY ALL
),
ordered AS (
  SELECT company_code, order_no, item, max(factor) AS factor, max(ordered_packs) AS packs, max(ordered_units) AS units,
         max(amount) AS amount, max(vat_amount) AS vat_amount, max(amount + vat_amount) AS gross,
         max(vat_code) AS vat_code, max(currency) AS currency, max(rate) AS rate
  FROM totals GROUP BY ALL
),
r AS (
  SELECT l.open_units, g.*, t.factor AS t_factor, t.packs AS t_packs, t.units AS t_units, t.amount AS t_amount,
         t.vat_amount AS t_vat, t.gross AS t_gross, t.vat_code AS t_code, t.currency AS t_currency, t.rate AS t_rate,
         coalesce(t.factor, g.factor) AS f, l.invoiced_units / f AS ip, g.received_packs - ip AS op,
         round(op, 9) = 0 AS settled, coalesce(nullif(g.rate, 0), 1) AS safe_rate,
         coalesce(i.amount_cur, 0) AS i_amount, coalesce(i.vat_home, 0) AS i_vat, b.blocked
  FROM listed l
  JOIN vals g USING (company_code, order_no, direction, item)
  LEFT JOIN invoiced i ON i.company_code = l.company_code AND i.order_no = l.order_no AND i.item = l.item
  LEFT JOIN ordered t ON t.company_code = l.company_code AND t.order_no = l.order_no AND t.item = l.item
  LEFT JOIN terms b ON b.company_code = l.company_code AND b.order_no = l.order_no
)
SELECT company_code, order_no, CASE direction WHEN 'A' THEN 'Receipt' ELSE 'Return' END AS direction, item, blocked,
       doc_date, due_date, text, doc_no, coalesce(t_packs, 0) AS ordered_packs, coalesce(t_units, 0) AS ordered_units,
       f AS factor, received_packs, ip AS invoiced_packs, op AS open_packs, open_units, description, supplier_item,
       item_price, coalesce(t_currency, currency) AS currency, coalesce(t_rate, rate) AS rate, project,
       CASE WHEN settled THEN coalesce(t_amount, amount * rate) - i_amount ELSE op * net_per_pack END AS outstanding,
       CASE WHEN t_amount IS NULL OR (t_amount = 0 AND amount <> 0) THEN vat_code ELSE t_code END AS vat_code,
       CASE WHEN settled THEN coalesce(t_vat, vat_amount / safe_rate) - i_vat ELSE op * vat_per_pack END AS vat,
       CASE WHEN settled THEN coalesce(t_gross, amount / safe_rate) - i_amount - i_vat
            ELSE op * (net_per_pack + vat_per_pack) END AS outstanding_incl_vat,
       account
FROM r
