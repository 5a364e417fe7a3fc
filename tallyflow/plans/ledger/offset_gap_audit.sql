WITH messages AS (
    SELECT source_table, topic, msg_partition, msg_offset, msg_time FROM change_envelopes
    UNION ALL SELECT 'turnover_feed', 'turnover', msg_partition, msg_offset, msg_time FROM feed_messages
)
SELECT source_table, topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS missing,
       lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM messages
WINDOW log AS (PARTITION BY source_table, topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
