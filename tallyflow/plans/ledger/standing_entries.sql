-- The last message of every ledger entry, unless it is a delete.
SELECT *
FROM classified_rows
WHERE side = 'image' AND entry_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_no ORDER BY msg_partition DESC, msg_offset DESC) = 1
    AND op IS DISTINCT FROM 'd'
