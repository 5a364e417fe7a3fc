WITH invoices AS (
    SELECT location_code, round(sum(sales), 2)::DECIMAL(24, 2) AS amount
    FROM stored_rows
    WHERE transaction_type = 'SALE' AND document_no IS NOT NULL AND total_sales_turnover IS NOT NULL
    GROUP BY location_code, document_no
), boxed AS (
    SELECT *, quantile_disc(amount, [0.25, 0.5, 0.75]) OVER (PARTITION BY location_code) AS q FROM invoices
), judged AS (
    SELECT *, amount BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS usual FROM boxed
)
SELECT location_code, count(*) AS invoices, (min(amount) FILTER (usual))::DOUBLE AS lower_whisker,
       q[1]::DOUBLE AS lower_quartile, q[2]::DOUBLE AS median, q[3]::DOUBLE AS upper_quartile,
       (max(amount) FILTER (usual))::DOUBLE AS upper_whisker, count(*) FILTER (NOT usual) AS outliers
FROM judged
GROUP BY ALL
