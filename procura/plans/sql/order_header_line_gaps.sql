WITH l AS (SELECT company_code, order_no, count(*) AS n FROM order_lines GROUP BY ALL),
h AS (SELECT DISTINCT company_code, order_no FROM order_headers)
SELECT coalesce(l.company_code, h.company_code) AS company_code, coalesce(l.order_no, h.order_no) AS order_no,
       CASE WHEN h.order_no IS NULL THEN 'no_header' ELSE 'no_lines' END AS issue, coalesce(l.n, 0) AS lines
FROM l FULL OUTER JOIN h ON l.company_code = h.company_code AND l.order_no = h.order_no
WHERE l.order_no IS NULL OR h.order_no IS NULL
