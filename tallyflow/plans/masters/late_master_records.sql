WITH uses AS (
    SELECT dimension, code, make_timestamp(epoch_us(min(msg_time))) AS first_use
    FROM master_references
    JOIN value_entry_changes USING (msg_partition, msg_offset)
    GROUP BY ALL
), arrivals AS (
    SELECT dimension, code, min(msg_time) AS first_arrival FROM master_images GROUP BY ALL
)
SELECT *, (epoch_us(first_arrival) - epoch_us(first_use)) / 1e6 AS wait_seconds
FROM uses
JOIN arrivals USING (dimension, code)
WHERE first_arrival > first_use
