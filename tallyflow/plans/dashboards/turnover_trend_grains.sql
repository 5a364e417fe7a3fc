SELECT grain, date_trunc(grain, __time)::DATE AS period_start, transaction_type,
       sum(total_sales_turnover) AS total_sales_turnover, sum(total_purchase_turnover) AS total_purchase_turnover,
       sum(total_quantity) AS total_quantity, sum(transaction_count)::BIGINT AS transaction_count
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM stored_history)
GROUP BY ALL
