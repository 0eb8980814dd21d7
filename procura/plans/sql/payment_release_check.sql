WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
items AS (
  SELECT company_code, order_no, item,
         round(coalesce(sum(-units) FILTER (subtype IN ('A', 'J')), 0.0), 3) AS received,
         round(coalesce(sum(units) FILTER (subtype IN ('T', 'Q')), 0.0), 3) AS invoiced
  FROM cur WHERE account = '   300002' AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q') GROUP BY ALL
)
SELECT id, company_code, creditor, order_no, amount, due_date,
       CASE WHEN blocked > 0 THEN 'blocked'
            WHEN NOT EXISTS (SELECT 1 FROM items i WHERE i.company_code = t.company_code AND i.order_no = t.order_no
                             AND i.received <> 0) THEN 'not_received'
            WHEN EXISTS (SELECT 1 FROM items i WHERE i.company_code = t.company_code AND i.order_no = t.order_no
                         AND i.invoiced > i.received) THEN 'over_invoiced'
            ELSE 'release' END AS decision
FROM payment_terms t
WHERE type = 'W' AND status IS NOT NULL AND status <> 'V' AND order_no IS NOT NULL
  AND entry_no IS NULL AND invoice_no IS NULL AND match_id IS NULL AND batch_no = 0
