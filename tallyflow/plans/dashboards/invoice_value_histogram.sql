WITH invoices AS (
    SELECT round(sum(sales), 2) AS amount
    FROM stored_rows
    WHERE transaction_type = 'SALE' AND document_no IS NOT NULL AND total_sales_turnover IS NOT NULL
    GROUP BY document_no
), buckets AS (
    SELECT n::INTEGER AS bucket, if(n > 0, (n - 1) * 100, NULL)::DOUBLE AS lower_bound,
           if(n < 21, n * 100, NULL)::DOUBLE AS upper_bound
    FROM range(22) numbers(n)
)
SELECT bucket, lower_bound, upper_bound, count(amount) AS invoices, coalesce(sum(amount), 0)::DOUBLE AS sales
FROM buckets
LEFT JOIN invoices ON amount >= coalesce(lower_bound, '-inf') AND amount < coalesce(upper_bound, 'inf')
GROUP BY ALL
