WITH t AS (
  SELECT w.*, (SELECT count(*) FROM payments p WHERE p.term_id = w.id AND p.company_code = w.company_code) AS payments,
         coalesce((SELECT sum(p.amount) FROM payments p WHERE p.term_id = w.id AND p.company_code = w.company_code), 0) AS s,
         (SELECT max(p.paid_at) FROM payments p WHERE p.term_id = w.id AND p.company_code = w.company_code) AS last_paid
  FROM payment_terms w WHERE type = 'W'
),
r AS (SELECT *, round(s, 2) AS paid, round(amount - s, 2) AS open_amount FROM t),
q AS (SELECT *, CASE WHEN open_amount = 0 THEN 'settled' WHEN paid = 0 THEN 'unpaid' WHEN open_amount > 0 THEN 'part_paid' ELSE 'overpaid' END AS state FROM r)
SELECT id, company_code, creditor, order_no, amount, due_date, payments, paid, last_paid, open_amount, state,
       coalesce(status = 'V', false) <> (state IN ('settled', 'overpaid')) AS status_differs
FROM q
