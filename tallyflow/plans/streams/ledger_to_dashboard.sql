SELECT date_trunc('month', __time)::DATE AS month, item_category_name, customer_country, transaction_type,
       sum(sales_turnover) AS total_sales_turnover, sum(purchase_turnover) AS total_purchase_turnover,
       sum(quantity) AS total_quantity, count(*) AS transaction_count, count(DISTINCT document_no) AS documents
FROM turnover_event_stream
WHERE __time IS NOT NULL
GROUP BY ALL
