-- The stored history with its time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(__time)) AS __time) FROM turnover_store
