SELECT company_code, journal, strftime(doc_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS entries, count(entry_no) AS numbered, coalesce(sum(amount), 0.0) AS amount
FROM journal_entries
WHERE status IN ('P', 'E') AND entry_type IS NOT NULL AND entry_type <> 'R' AND doc_date IS NOT NULL
GROUP BY ALL
