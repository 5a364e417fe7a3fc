SELECT topic, msg_key, target_table, image ->> field AS label, msg_partition, msg_offset
FROM change_envelopes
JOIN (VALUES ('erp.value_entry', 'ledger', '/Document No_'), ('erp.item', 'articles', '/Description'),
             ('erp.customer', 'partners', '/Name'), ('erp.vendor', 'partners', '/Name'),
             ('erp.payment_terms', 'terms', '/Description'), ('cdc.depot-2.Stock_Move', 'moves', '/Description')
     ) targets(topic, target_table, field) USING (topic)
WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR image IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY msg_partition DESC, msg_offset DESC) = 1
    AND msg_value IS NOT NULL AND op IS DISTINCT FROM 'd'
