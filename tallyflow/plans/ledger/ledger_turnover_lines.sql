SELECT msg_partition, msg_offset, posting_date AS __time, item_no, location_code, document_no, transaction_type,
       sales_turnover, purchase_turnover, quantity,
       if(document_type IN (2, 4), source_no, 'OTHER') AS customer_no,
       if(document_type IN (6, 8), source_no, 'OTHER') AS vendor_no,
       if(document_type IN (2, 4), salesperson_code, 'OTHER') AS salesperson_code
FROM classified_rows
WHERE side = 'image'
