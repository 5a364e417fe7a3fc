WITH fields AS (
    SELECT msg_partition, msg_offset, side, entry_no,
           unnest(['Item No_', 'Source No_', 'Salespers__Purch_ Code', 'Location Code', 'Document No_',
                   'Posting Date', 'Document Type', 'Sales Amount (Actual)', 'Cost Amount (Actual)',
                   'Purchase Amount (Actual)', 'Item Ledger Entry Quantity']) AS field_name,
           unnest([item_no, source_no, salesperson_code, location_code, document_no]) AS as_text,
           unnest([NULL, NULL, NULL, NULL, NULL, epoch_ms(posting_date), document_type, sales_amount, cost_amount,
                   purchase_amount, quantity]) AS as_number
    FROM ledger_rows
    WHERE op = 'u' AND r IS NOT NULL
)
SELECT msg_partition, msg_offset, field_name, a.entry_no, b.as_text AS old_text, a.as_text AS new_text,
       b.as_number AS old_number, a.as_number AS new_number
FROM fields b JOIN fields a USING (msg_partition, msg_offset, field_name)
WHERE b.side = 'before' AND a.side = 'after'
  AND (a.as_text IS DISTINCT FROM b.as_text OR a.as_number IS DISTINCT FROM b.as_number)
