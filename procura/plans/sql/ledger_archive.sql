WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
items AS (
  SELECT company_code, order_no, item,
         round(coalesce(sum(-units) FILTER (kind <> 'B' AND subtype IN ('A', 'J')), 0.0), 3) AS received,
         round(coalesce(sum(units) FILTER (subtype IN ('T', 'Q')), 0.0), 3) AS invoiced
  FROM cur
  WHERE account = '   300002' AND order_no IS NOT NULL
    AND ((kind = 'B' AND subtype IN ('A', 'J')) OR (kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')))
  GROUP BY ALL
),
finished AS (
  SELECT company_code, order_no FROM items GROUP BY ALL HAVING bool_and(received <> 0 AND invoiced = received)
  INTERSECT
  SELECT company_code, order_no FROM cur GROUP BY ALL HAVING max(doc_date) < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  EXCEPT
  SELECT company_code, order_no FROM payment_terms
  WHERE type = 'W' AND status IS NOT NULL AND status <> 'V' AND order_no IS NOT NULL
    AND entry_no IS NULL AND invoice_no IS NULL AND match_id IS NULL AND batch_no = 0
)
SELECT c.company_code, year(c.doc_date AT TIME ZONE 'UTC') AS year,
       count(f.order_no) AS archived_lines, count(*) - count(f.order_no) AS active_lines
FROM cur c LEFT JOIN finished f ON f.company_code = c.company_code AND f.order_no = c.order_no
GROUP BY ALL
