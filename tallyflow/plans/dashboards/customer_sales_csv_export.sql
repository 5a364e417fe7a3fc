SELECT year, customer_no, customer_name, customer_city, sum(total_sales_turnover) AS net_sales,
       sum(transaction_count)::BIGINT AS transactions
FROM sales_rows
GROUP BY ALL
