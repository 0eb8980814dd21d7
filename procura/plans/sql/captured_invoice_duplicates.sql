WITH n AS (
  SELECT id, trim(regexp_replace(lower(nfc_normalize(creditor_name)), '\s+', ' ', 'g')) AS name, invoice_date, amount
  FROM captured_invoices WHERE invoice_date IS NOT NULL
)
SELECT name, invoice_date, amount, list_sort(list(id)) AS ids, count(*) AS n
FROM n GROUP BY ALL HAVING count(*) >= 2
