SELECT entry_no, posting_date, document_type, item_no, source_no, sales_amount, cost_amount, purchase_amount,
       quantity, salesperson_code, location_code, document_no, msg_partition, msg_offset
FROM standing_entries
