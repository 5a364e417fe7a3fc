SELECT month, item_no, item_category_code_from_item, customer_country, location_code, transaction_type,
       sum(total_sales_turnover) AS total_sales_turnover, sum(total_purchase_turnover) AS total_purchase_turnover,
       sum(total_quantity) AS total_quantity, sum(transaction_count)::BIGINT AS transaction_count
FROM stored_rows
GROUP BY ALL
