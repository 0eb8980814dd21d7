WITH versions AS (SELECT DISTINCT * FROM ledger),
texts AS (SELECT id, modified_at, CAST(COLUMNS(* EXCLUDE (id, modified_at)) AS VARCHAR) FROM versions),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (id, modified_at))))),
compared AS (
  SELECT *, lag(content) OVER w AS previous, lag(modified_at) OVER w AS previous_at
  FROM cells WINDOW w AS (PARTITION BY id, field ORDER BY modified_at)
),
changes AS (
  SELECT id, modified_at, previous_at, list(field ORDER BY field) AS changed
  FROM compared WHERE previous_at IS NOT NULL AND content IS DISTINCT FROM previous GROUP BY ALL
)
SELECT c.id, a.company_code, c.modified_at AS changed_at, c.previous_at, c.changed, b.units AS units_before,
       a.units AS units_after, b.checked = 1 AND b.reviewed = 1 AS approved_before,
       a.checked = 1 AND a.reviewed = 1 AS approved_after
FROM changes c
JOIN versions a ON a.id = c.id AND a.modified_at = c.modified_at
JOIN versions b ON b.id = c.id AND b.modified_at = c.previous_at
