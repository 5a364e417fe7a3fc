WITH sides AS (
    SELECT *, if(r IS NULL, NULL, struct_pack(entry_no, posting_date, document_type, item_no, source_no, sales_amount,
                                              cost_amount, purchase_amount, quantity, salesperson_code,
                                              location_code, document_no)) AS fields
    FROM ledger_rows
), changes AS (
    SELECT msg_partition, msg_offset, op, any_value(entry_no) FILTER (side = 'image') AS entry_no,
           any_value(fields) FILTER (side = 'before') AS named, any_value(fields) FILTER (side = 'after') AS written
    FROM sides
    GROUP BY msg_partition, msg_offset, op, msg_value
    QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY msg_partition, msg_offset) = 1
), linked AS (
    SELECT *, lag(written) OVER log AS standing, lag(msg_partition) OVER log AS previous_partition,
           lag(msg_offset) OVER log AS previous_offset
    FROM changes
    WHERE entry_no IS NOT NULL
    WINDOW log AS (PARTITION BY entry_no ORDER BY msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, entry_no, op,
       CASE WHEN standing IS NULL THEN 'unseen_row' WHEN named IS NULL THEN 'unretracted_row'
            ELSE 'different_row' END AS fault,
       previous_partition, previous_offset
FROM linked
WHERE named IS DISTINCT FROM standing
