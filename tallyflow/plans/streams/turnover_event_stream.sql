SELECT * EXCLUDE (msg_partition, msg_offset) FROM turnover_event_table
