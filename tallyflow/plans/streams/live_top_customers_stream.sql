WITH totals AS (
    SELECT __time::DATE AS day, customer_no,
           round(sum(coalesce(sales_turnover, 0)::DECIMAL(30, 6)), 2)::DOUBLE AS net_sales, count(*) AS events
    FROM timed_events
    WHERE transaction_type IN ('SALE', 'SALE_RETURN') AND customer_no IS NOT NULL
    GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY net_sales DESC, customer_no))::INTEGER AS place,
       customer_no, net_sales, events
FROM totals
QUALIFY place <= 10
