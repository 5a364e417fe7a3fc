-- One row per distinct ledger change. Which copy's position the stream keeps is open, so it is left out.
SELECT DISTINCT ON (msg_value) change_lsn, op, entry_no, posting_date, document_type, sales_amount
FROM ledger_rows
WHERE side = 'image' AND r IS NOT NULL
