WITH cells AS (
    SELECT 'country' AS chart, customer_country AS label, * FROM sales_rows WHERE location_code IN ('L01', 'L02')
    UNION ALL
    SELECT 'location', location_code, * FROM sales_rows WHERE customer_country = 'XA'
    UNION ALL
    SELECT unnest(['category', 'salesperson']), unnest([item_category_name, salesperson_code]), *
    FROM sales_rows
    WHERE customer_country = 'XA' AND location_code IN ('L01', 'L02')
)
SELECT chart, label, sum(sales)::DOUBLE AS net_sales, sum(transaction_count)::BIGINT AS transactions
FROM cells
GROUP BY ALL
