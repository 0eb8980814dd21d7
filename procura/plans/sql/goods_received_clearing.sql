WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
booked AS (SELECT *, subtype IN ('A', 'J') AS receipt FROM cur
           WHERE account = '   300002' AND kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')),
g AS (
  SELECT company_code, order_no, item,
         coalesce(sum(-units) FILTER (receipt), 0.0) AS received_units,
         coalesce(sum(-amount) FILTER (receipt), 0.0) AS received_amount,
         coalesce(sum(units) FILTER (NOT receipt), 0.0) AS invoiced_units,
         coalesce(sum(amount) FILTER (NOT receipt), 0.0) AS invoiced_amount,
         bool_or(receipt) AS any_receipt, bool_or(NOT receipt) AS any_invoice
  FROM booked GROUP BY ALL
)
SELECT * EXCLUDE (any_receipt, any_invoice), received_amount - invoiced_amount AS balance,
       CASE WHEN order_no IS NULL THEN 'no_order' WHEN NOT any_invoice THEN 'not_invoiced'
            WHEN NOT any_receipt THEN 'not_received'
            WHEN round(received_units, 3) <> round(invoiced_units, 3) THEN 'quantity'
            WHEN round(received_amount - invoiced_amount, 2) <> 0 THEN 'value' ELSE 'cleared' END AS status
FROM g
