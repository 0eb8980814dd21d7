WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1),
steps AS (
  SELECT DISTINCT company_code, order_no, CAST(doc_date AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN kind = 'B' THEN '1order' WHEN subtype = 'A' THEN '2receipt' WHEN subtype = 'J' THEN '3return'
              ELSE '4invoice' END AS step
  FROM cur
  WHERE account = '   300002' AND order_no IS NOT NULL
    AND ((kind = 'B' AND subtype IN ('A', 'J')) OR (kind IN ('N', 'X') AND subtype IN ('A', 'J', 'T', 'Q')))
),
turns AS (SELECT *, lag(step) OVER (PARTITION BY company_code, order_no ORDER BY day, step) AS previous FROM steps),
courses AS (
  SELECT company_code, order_no, max(day) - min(day) AS days,
         string_agg(step[2:], ' > ' ORDER BY day, step) FILTER (step IS DISTINCT FROM previous) AS variant
  FROM turns GROUP BY ALL
)
SELECT company_code, variant, count(*) AS orders, avg(days) AS mean_days FROM courses GROUP BY ALL
