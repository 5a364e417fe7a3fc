SELECT i.code AS item_no, i.label AS item_name, i.category_code, coalesce(k.label, 'UNKNOWN') AS category_name,
       i.group_code, coalesce(g.label, 'UNKNOWN') AS group_name, i.deleted
FROM master_records i
LEFT JOIN master_records k ON k.dimension = 'item_category' AND k.code = i.category_code
LEFT JOIN master_records g ON g.dimension = 'product_group' AND g.code = i.group_code
WHERE i.dimension = 'item'
