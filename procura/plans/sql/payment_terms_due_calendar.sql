WITH t AS (
  SELECT *, CAST(due_date AT TIME ZONE 'UTC' AS DATE) AS d FROM payment_terms
  WHERE type = 'W' AND status IS NOT NULL AND status <> 'V' AND order_no IS NOT NULL
    AND entry_no IS NULL AND invoice_no IS NULL AND match_id IS NULL AND batch_no = 0
)
SELECT company_code, strftime(d - CAST((isodow(d) - 1) AS INTEGER), '%Y-%m-%d') AS week, count(*) AS terms,
       sum(amount) AS amount, count(*) FILTER (WHERE blocked >= 1) AS blocked_terms
FROM t GROUP BY ALL
