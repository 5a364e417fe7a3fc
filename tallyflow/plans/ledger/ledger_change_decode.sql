SELECT msg_partition, msg_offset, op,
       CASE WHEN after_row IS NOT NULL THEN 'after' WHEN before_row IS NOT NULL THEN 'before' END AS image_side,
       entry_no, posting_date, document_type, item_no, source_no, sales_amount, cost_amount, purchase_amount,
       quantity, salesperson_code, location_code, document_no
FROM ledger_rows
WHERE side = 'image'
