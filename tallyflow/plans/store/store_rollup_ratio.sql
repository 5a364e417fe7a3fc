WITH as_stored AS (
    SELECT day, sum(transaction_count)::BIGINT AS events, count(*) AS stored_rows FROM stored_rows GROUP BY ALL
), merged AS (
    SELECT __time::DATE AS day, count(*) AS compacted_rows FROM store_compaction GROUP BY ALL
)
SELECT *, events / stored_rows AS rollup_ratio, 1 - compacted_rows / stored_rows AS saving
FROM as_stored
JOIN merged USING (day)
