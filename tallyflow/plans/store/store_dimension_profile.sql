WITH padded AS (
    SELECT * EXCLUDE (__time, total_sales_turnover, total_purchase_turnover, total_quantity) FROM turnover_store
    UNION ALL BY NAME SELECT 0 AS transaction_count
), counted AS (
    SELECT dimension, v, sum(transaction_count)::BIGINT AS events
    FROM padded UNPIVOT INCLUDE NULLS (v FOR dimension IN (COLUMNS(* EXCLUDE (transaction_count))))
    GROUP BY ALL
)
SELECT dimension, count(v) AS distinct_values,
       sum(if(v IS NULL, events, 0))::BIGINT AS null_events, sum(if(v = '', events, 0))::BIGINT AS empty_events,
       sum(if(v = 'UNKNOWN', events, 0))::BIGINT AS unknown_events,
       sum(if(v = 'OTHER', events, 0))::BIGINT AS other_events,
       first(v ORDER BY events DESC, v) FILTER (v IS NOT NULL) AS top_value,
       max(events) FILTER (v IS NOT NULL) AS top_events
FROM counted
GROUP BY ALL
