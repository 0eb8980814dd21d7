SELECT company_code, order_no, max(blocked) AS blocked
FROM payment_terms
WHERE type = 'W' AND status IS NOT NULL AND status <> 'V' AND order_no IS NOT NULL
  AND entry_no IS NULL AND invoice_no IS NULL AND match_id IS NULL AND batch_no = 0
GROUP BY ALL
