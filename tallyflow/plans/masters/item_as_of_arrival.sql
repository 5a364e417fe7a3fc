SELECT l.msg_partition, l.msg_offset, l.item_no, i.code IS NOT NULL AS known,
       coalesce(i.label, 'UNKNOWN') AS item_name, i.category_code, i.group_code
FROM ledger_rows l
LEFT JOIN master_images i ON i.dimension = 'item' AND i.code = l.item_no AND i.msg_time <= l.msg_time
WHERE l.side = 'image' AND l.item_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.msg_partition, l.msg_offset
                           ORDER BY i.msg_time DESC, i.msg_partition DESC, i.msg_offset DESC) = 1
