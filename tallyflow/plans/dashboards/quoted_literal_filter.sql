SELECT location_name, month,
       sum(total_sales_turnover) AS total_sales_turnover, sum(total_purchase_turnover) AS total_purchase_turnover,
       sum(total_quantity) AS total_quantity, sum(transaction_count)::BIGINT AS transaction_count
FROM stored_rows
WHERE location_name IN ('Dépôt de l''Orvane', '"Quai Brelmo"', 'x'' OR ''1''=''1', 'Quai%')
GROUP BY ALL
