SELECT company_code, item, creditor, count(*) AS terms,
       coalesce(list_sort(list_distinct(list(supplier_item) FILTER (WHERE supplier_item IS NOT NULL))), []) AS codes,
       list_sort(list_distinct(list(pack_size))) AS pack_sizes
FROM supplier_items GROUP BY ALL HAVING count(*) >= 2
