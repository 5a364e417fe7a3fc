WITH customers AS (
    SELECT customer_no,
           ((SELECT max(day) FROM sales_rows WHERE transaction_type = 'SALE')
               - max(day) FILTER (transaction_type = 'SALE'))::INTEGER AS recency_days,
           count(DISTINCT document_no) FILTER (transaction_type = 'SALE') AS invoices,
           round(sum(sales), 2)::DOUBLE AS net_sales
    FROM sales_rows
    WHERE customer_no IS NOT NULL
    GROUP BY customer_no
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM customers
WHERE recency_days IS NOT NULL
