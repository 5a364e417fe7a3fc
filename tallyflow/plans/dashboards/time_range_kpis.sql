WITH ranges(range_name, since, until) AS (
    VALUES ('march', TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01'),
           ('april', epoch_ms(1711929600000), epoch_ms(1714521600000)),
           ('both', TIMESTAMP '2024-03-01', TIMESTAMP '2024-05-01'),
           ('none', TIMESTAMP '2024-04-01', TIMESTAMP '2024-04-01')
)
SELECT range_name, coalesce(sum(sales), 0)::DOUBLE AS net_sales, coalesce(sum(purchases), 0)::DOUBLE AS net_purchases,
       coalesce(sum(transaction_count), 0)::BIGINT AS transactions,
       count(DISTINCT customer_no) FILTER (transaction_type IN ('SALE', 'SALE_RETURN')) AS customers
FROM ranges LEFT JOIN stored_rows ON __time >= since AND __time < until
GROUP BY ALL
