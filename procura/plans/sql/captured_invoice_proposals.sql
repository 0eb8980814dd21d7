WITH open_lines AS ({open_receipts_by_line_rows}),
company AS ({employee_company}),
candidates AS (
  SELECT company_code, 'order' AS match, order_no, NULL AS doc_no, sum(outstanding_incl_vat) AS value, max(doc_date) AS received_at
  FROM open_lines GROUP BY company_code, order_no
  UNION ALL
  SELECT company_code, 'delivery', order_no, doc_no, sum(outstanding_incl_vat), max(doc_date)
  FROM open_lines WHERE doc_no IS NOT NULL GROUP BY company_code, order_no, doc_no
)
SELECT i.id, e.company_code, i.invoice_id, i.amount, c.match, c.order_no, c.doc_no, c.value, c.received_at
FROM captured_invoices i
JOIN company e ON e.employee = i.employee
JOIN candidates c ON c.company_code = e.company_code AND abs(c.value - i.amount) < 0.505
 AND CAST(c.received_at AT TIME ZONE 'UTC' AS DATE) <= CAST(coalesce(i.invoice_date, i.captured_at) AT TIME ZONE 'UTC' AS DATE)
WHERE i.amount <> 0
QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY c.received_at DESC, c.match = 'delivery', c.order_no, c.doc_no) = 1
