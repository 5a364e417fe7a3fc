SELECT * EXCLUDE (total_sales_turnover, total_purchase_turnover, total_quantity, transaction_count),
       sum(total_sales_turnover) AS total_sales_turnover, sum(total_purchase_turnover) AS total_purchase_turnover,
       sum(total_quantity) AS total_quantity, sum(transaction_count)::BIGINT AS transaction_count
FROM stored_history
GROUP BY ALL
