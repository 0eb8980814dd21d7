WITH q AS (
  SELECT * FROM journal_entries
  WHERE journal IN (' 60', ' 64', ' 67') AND status IN ('P', 'E') AND entry_type IS NOT NULL AND entry_type <> 'R'
)
SELECT j.company_code, j.journal, j.abbreviation, j.name AS description,
       count(q.entry_no) AS entries,
       coalesce(strftime(max(q.doc_date) AT TIME ZONE 'UTC', '%Y-%m-%d'), '1900-01-01') AS last_entry,
       coalesce(CASE WHEN j.type IN ('K', 'G', 'B') THEN sum(q.closing - q.opening) ELSE sum(q.amount) END, 0.0) AS total
FROM journals j LEFT JOIN q ON q.company_code = j.company_code AND q.journal = j.journal
WHERE j.type IS NOT NULL AND j.type NOT IN ('W', 'T', 'R', 'V', 'M', 'K', 'B', 'G')
GROUP BY j.company_code, j.journal, j.abbreviation, j.name, j.type
ORDER BY j.company_code, j.journal
