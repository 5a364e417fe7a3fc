SELECT * EXCLUDE (msg_time, msg_value, sales_turnover, purchase_turnover, quantity),
       sum(sales_turnover) AS total_sales_turnover, sum(purchase_turnover) AS total_purchase_turnover,
       sum(quantity) AS total_quantity, count(*) AS transaction_count
FROM timed_events
GROUP BY ALL
