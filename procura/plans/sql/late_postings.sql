WITH cur AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
SELECT company_code, strftime(doc_date AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(doc_date) > 30 * 86400000000) AS late,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(doc_date) > 30 * 86400000000) / count(*) AS share
FROM cur GROUP BY ALL
