WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, msg_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM change_envelopes
    WHERE source_table = 'value_entry_changes'
)
SELECT window_start, count(*) AS messages, count(image) FILTER (op IN ('c', 'r')) AS inserts,
       count(image) FILTER (op = 'u') AS updates, count(image) FILTER (op = 'd') AS deletes,
       count(*) - count(msg_value) AS tombstones, count(msg_value) - count(image) AS unreadable
FROM placed
GROUP BY ALL
