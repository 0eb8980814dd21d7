SELECT employee, count(*) AS invoices, CAST(sum(amount) AS BIGINT) AS amount,
       count(*) FILTER (WHERE register_status IS NULL) AS unregistered,
       min(captured_at) AS first_captured, max(captured_at) AS last_captured
FROM captured_invoices WHERE employee IS NOT NULL GROUP BY employee
