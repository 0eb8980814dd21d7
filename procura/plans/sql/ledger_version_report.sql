SELECT company_code, count(*) AS delivered,
       count(*) - count(DISTINCT (id, modified_at)) AS repeated,
       count(DISTINCT (id, modified_at)) - count(DISTINCT id) AS superseded,
       count(DISTINCT id) AS current
FROM ledger GROUP BY company_code
