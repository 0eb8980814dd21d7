-- Company 110's captured invoices, no optional filter set.
WITH emp AS (SELECT employee, max(company_code) AS company_code FROM employee_companies GROUP BY employee)
SELECT i.id, i.invoice_id, i.creditor_name,
       strftime(i.invoice_date AT TIME ZONE 'UTC', '%Y-%m-%d') AS invoice_date,
       i.amount, i.register_status
FROM captured_invoices i JOIN emp e ON i.employee = e.employee
WHERE e.company_code = '110'
