SELECT id, invoice_id, employee, amount,
       CASE WHEN employee IS NULL THEN 'no_employee' ELSE 'unknown_employee' END AS reason
FROM captured_invoices i
WHERE employee IS NULL
   OR NOT EXISTS (SELECT 1 FROM employee_companies e WHERE e.employee = i.employee)
