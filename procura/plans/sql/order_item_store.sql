WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
l AS (
  SELECT company_code, order_no, item, count(*) AS n, sum(net) AS net, max(delivery_date) AS delivery_date
  FROM order_lines GROUP BY ALL
),
b AS (
  SELECT company_code, order_no, item,
         sum(-units) FILTER (subtype IN ('A', 'J')) AS ru, sum(-amount) FILTER (subtype IN ('A', 'J')) AS ra,
         sum(units) FILTER (subtype IN ('T', 'Q')) AS iu, sum(amount) FILTER (subtype IN ('T', 'Q')) AS ia,
         max(doc_date) FILTER (subtype IN ('A', 'J')) AS last_receipt, max(doc_date) FILTER (subtype IN ('T', 'Q')) AS last_invoice
  FROM cur WHERE account = '   300002' AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q') GROUP BY ALL
)
SELECT company_code, order_no, item, coalesce(n, 0) AS order_lines, coalesce(net, 0) AS ordered_amount,
       coalesce(ru, 0) AS received_units, coalesce(ra, 0) AS received_amount, coalesce(iu, 0) AS invoiced_units,
       coalesce(ia, 0) AS invoiced_amount, coalesce(ra, 0) - coalesce(ia, 0) AS uninvoiced_amount,
       delivery_date, last_receipt, last_invoice
FROM l FULL JOIN b USING (company_code, order_no, item)
WHERE company_code IS NOT NULL AND order_no IS NOT NULL AND item IS NOT NULL
