SELECT employee, max(company_code) AS company_code FROM employee_companies GROUP BY employee
