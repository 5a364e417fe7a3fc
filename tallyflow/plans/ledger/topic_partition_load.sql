WITH keyed AS (
    SELECT topic, msg_partition, msg_key, count(*) AS n FROM change_envelopes GROUP BY ALL
)
SELECT topic, msg_partition, sum(n)::BIGINT AS messages, count(msg_key) AS record_keys,
       first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS busiest_key,
       max(n) FILTER (msg_key IS NOT NULL) AS busiest_key_messages,
       sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share
FROM keyed
GROUP BY topic, msg_partition
