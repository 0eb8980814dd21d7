WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
b AS (
  SELECT company_code, order_no, item,
         sum(CASE WHEN kind = 'B' AND subtype IN ('A', 'J') THEN amount_cur END) AS oa,
         sum(CASE WHEN kind = 'B' AND subtype IN ('A', 'J') THEN units END) AS ou,
         sum(CASE WHEN kind IN ('N', 'X') AND subtype IN ('T', 'Q') THEN amount_cur END) AS ia,
         sum(CASE WHEN kind IN ('N', 'X') AND subtype IN ('T', 'Q') THEN units END) AS iu
  FROM cur WHERE account = '   300002' AND order_no IS NOT NULL
  GROUP BY ALL
)
SELECT company_code, order_no, item, oa / ou AS order_price, ia / iu AS invoice_price,
       ia / iu - oa / ou AS variance,
       CASE WHEN oa / ou <> 0 THEN 100 * (ia / iu - oa / ou) / (oa / ou) END AS variance_pct
FROM b WHERE ou <> 0 AND iu <> 0
