SELECT e.company_code, e.journal, count(*) AS entries, coalesce(sum(e.amount), 0.0) AS amount,
       min(e.doc_date) AS first_date, max(e.doc_date) AS last_date
FROM journal_entries e
WHERE NOT EXISTS (SELECT 1 FROM journals j WHERE j.company_code = e.company_code AND j.journal = e.journal)
GROUP BY ALL
