SELECT msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN body IS NULL THEN 'not_json'
            WHEN (body ->> '/__time') IS NULL THEN 'no_time' ELSE 'bad_time' END AS reason,
       msg_value
FROM feed_messages
WHERE __time IS NULL
