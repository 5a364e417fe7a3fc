WITH cells AS (
    SELECT location_code, isodow(day)::INTEGER AS weekday, sales, transaction_count FROM sales_rows
    UNION ALL
    SELECT DISTINCT location_code, unnest([1, 2, 3, 4, 5, 6, 7]), 0, 0 FROM sales_rows
)
SELECT location_code, weekday, sum(sales)::DOUBLE AS net_sales, sum(transaction_count)::BIGINT AS transactions,
       net_sales / nullif(sum(sum(sales)) OVER (PARTITION BY location_code), 0) AS location_share
FROM cells
GROUP BY location_code, weekday
