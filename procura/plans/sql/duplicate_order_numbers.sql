SELECT order_no, list_sort(list_distinct(list(company_code))) AS companies, count(DISTINCT company_code) AS n_companies
FROM order_headers GROUP BY order_no HAVING count(DISTINCT company_code) >= 2
