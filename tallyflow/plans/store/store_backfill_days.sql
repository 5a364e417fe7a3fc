WITH afterwards AS (
    SELECT * FROM stored_history WHERE __time < '2024-12-01' OR __time >= '2025-01-01'
    UNION ALL
    SELECT * EXCLUDE (sales_turnover, purchase_turnover, quantity),
           sum(sales_turnover), sum(purchase_turnover), sum(quantity), count(*)
    FROM turnover_event_stream
    WHERE __time >= '2024-12-01' AND __time < '2025-01-01'
    GROUP BY ALL
)
SELECT __time::DATE AS day, transaction_type, count(*) AS stored_rows,
       sum(total_sales_turnover) AS total_sales_turnover, sum(total_purchase_turnover) AS total_purchase_turnover,
       sum(total_quantity) AS total_quantity, sum(transaction_count)::BIGINT AS transaction_count
FROM afterwards
GROUP BY ALL
