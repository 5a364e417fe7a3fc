-- Every message of the five change archives with the parts of its envelope.
WITH messages AS (
    SELECT 'value_entry_changes' AS source_table, * FROM value_entry_changes
    UNION ALL BY NAME SELECT 'item_changes' AS source_table, * FROM item_changes
    UNION ALL BY NAME SELECT 'customer_changes' AS source_table, * FROM customer_changes
    UNION ALL BY NAME SELECT 'vendor_changes' AS source_table, * FROM vendor_changes
    UNION ALL BY NAME SELECT 'setup_changes' AS source_table, * FROM setup_changes
), parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM messages
), sides AS (
    SELECT *,
           CASE WHEN json_type(body, '$.payload.before') = 'OBJECT' THEN body -> '$.payload.before' END AS before_row,
           CASE WHEN json_type(body, '$.payload.after') = 'OBJECT' THEN body -> '$.payload.after' END AS after_row
    FROM parsed
)
SELECT source_table, topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
       msg_key, msg_value, coalesce(json_type(body) = 'OBJECT', false) AS is_json,
       body ->> '$.payload.op' AS op,
       body ->> '$.payload.source.change_lsn' AS change_lsn,
       before_row, after_row, coalesce(after_row, before_row) AS image
FROM sides
