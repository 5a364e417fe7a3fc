WITH judged AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN NOT is_json THEN 'not_json'
                WHEN r IS NULL THEN 'no_image'
                WHEN (posting_date IS NULL AND json_type(r, '/Posting Date') <> 'NULL')
                  OR (document_type IS NULL AND json_type(r, '/Document Type') <> 'NULL')
                  OR (sales_amount IS NULL AND json_type(r, '/Sales Amount (Actual)') <> 'NULL')
                  OR (cost_amount IS NULL AND json_type(r, '/Cost Amount (Actual)') <> 'NULL')
                  OR (purchase_amount IS NULL AND json_type(r, '/Purchase Amount (Actual)') <> 'NULL')
                  OR (quantity IS NULL AND json_type(r, '/Item Ledger Entry Quantity') <> 'NULL')
                    THEN 'wrong_type'
                WHEN posting_date IS NULL THEN 'no_posting_date' END AS reason,
           msg_value
    FROM ledger_rows
    WHERE side = 'image'
)
SELECT * FROM judged WHERE reason IS NOT NULL
