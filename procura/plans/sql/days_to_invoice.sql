WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
b AS (
  SELECT company_code, order_no, item,
         min(CASE WHEN subtype = 'A' THEN doc_date END) AS first_receipt,
         min(CASE WHEN subtype IN ('T', 'Q') THEN doc_date END) AS first_invoice
  FROM cur
  WHERE account = '   300002' AND order_no IS NOT NULL AND kind IN ('N', 'X') AND subtype IN ('A', 'T', 'Q')
  GROUP BY ALL
)
SELECT company_code, order_no, item, first_receipt, first_invoice,
       CAST(trunc((epoch_us(first_invoice) - epoch_us(first_receipt)) / 86400000000.0) AS INTEGER) AS days
FROM b WHERE first_receipt IS NOT NULL AND first_invoice IS NOT NULL
