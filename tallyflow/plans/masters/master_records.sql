-- The last image of every master record.
SELECT * EXCLUDE (msg_time)
FROM master_images
QUALIFY row_number() OVER (PARTITION BY dimension, code ORDER BY msg_partition DESC, msg_offset DESC) = 1
