WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT r.company_code, r.creditor,
       CAST(year(r.doc_date AT TIME ZONE 'UTC') AS VARCHAR) || '-Q' || CAST(quarter(r.doc_date AT TIME ZONE 'UTC') AS VARCHAR) AS quarter,
       count(*) AS receipts,
       count(*) FILTER (WHERE CAST(r.doc_date AT TIME ZONE 'UTC' AS DATE) <= CAST(l.delivery_date AT TIME ZONE 'UTC' AS DATE)) AS on_time,
       count(*) FILTER (WHERE CAST(r.doc_date AT TIME ZONE 'UTC' AS DATE) <= CAST(l.delivery_date AT TIME ZONE 'UTC' AS DATE)) / count(*) AS rate
FROM cur r JOIN order_lines l ON l.line_guid = r.linked_guid
WHERE r.kind IN ('N', 'X') AND r.subtype = 'A' AND r.account = '   300002'
GROUP BY ALL
