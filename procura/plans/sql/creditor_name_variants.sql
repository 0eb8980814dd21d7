WITH n AS (SELECT trim(regexp_replace(lower(nfc_normalize(creditor_name)), '\s+', ' ', 'g')) AS name, creditor_name FROM captured_invoices)
SELECT name, list_sort(list_distinct(list(creditor_name))) AS spellings, count(*) AS invoices
FROM n GROUP BY name HAVING count(DISTINCT creditor_name) >= 2
