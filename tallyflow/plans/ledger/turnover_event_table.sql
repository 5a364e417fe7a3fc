SELECT l.msg_partition, l.msg_offset, l.__time,
       l.item_no, coalesce(i.label, 'UNKNOWN') AS item_name,
       i.category_code AS item_category_code_from_item, coalesce(k.label, 'UNKNOWN') AS item_category_name,
       i.group_code AS item_group_code_from_item, coalesce(g.label, 'UNKNOWN') AS item_group_name,
       l.customer_no, coalesce(c.label, 'UNKNOWN') AS customer_name,
       coalesce(c.city, 'UNKNOWN') AS customer_city, coalesce(c.country, 'UNKNOWN') AS customer_country,
       l.vendor_no, coalesce(v.label, 'UNKNOWN') AS vendor_name,
       l.salesperson_code, coalesce(s.label, 'UNKNOWN') AS salesperson_name,
       l.location_code, coalesce(o.label, 'UNKNOWN') AS location_name,
       l.document_no, l.transaction_type, l.sales_turnover, l.purchase_turnover, l.quantity
FROM ledger_turnover_lines l
LEFT JOIN master_data_current i ON i.dimension = 'item' AND i.code = l.item_no
LEFT JOIN master_data_current k ON k.dimension = 'item_category' AND k.code = i.category_code
LEFT JOIN master_data_current g ON g.dimension = 'product_group' AND g.code = i.group_code
LEFT JOIN master_data_current c ON c.dimension = 'customer' AND c.code = l.customer_no
LEFT JOIN master_data_current v ON v.dimension = 'vendor' AND v.code = l.vendor_no
LEFT JOIN master_data_current s ON s.dimension = 'salesperson' AND s.code = l.salesperson_code
LEFT JOIN master_data_current o ON o.dimension = 'location' AND o.code = l.location_code
