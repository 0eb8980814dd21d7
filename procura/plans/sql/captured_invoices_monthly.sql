WITH emp AS (SELECT employee, max(company_code) AS company_code FROM employee_companies GROUP BY employee)
SELECT e.company_code, strftime(i.invoice_date AT TIME ZONE 'UTC', '%Y-%m') AS month, i.register_status,
       count(*) AS invoices, CAST(sum(i.amount) AS BIGINT) AS amount,
       count(*) FILTER (WHERE i.amount < 0) AS credit_notes
FROM captured_invoices i JOIN emp e ON i.employee = e.employee
WHERE i.invoice_date IS NOT NULL
GROUP BY ALL
