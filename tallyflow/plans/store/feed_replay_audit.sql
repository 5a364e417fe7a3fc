WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY msg_value) AS copy_no FROM timed_events
)
SELECT __time::DATE AS day, transaction_type, count(*) AS events, count(*) FILTER (copy_no > 1) AS repeats,
       max(copy_no) AS most_copies,
       round(coalesce(sum(sales_turnover::DECIMAL(30, 6)) FILTER (copy_no > 1), 0), 2)::DOUBLE AS repeated_sales,
       round(coalesce(sum(purchase_turnover::DECIMAL(30, 6)) FILTER (copy_no > 1), 0), 2)::DOUBLE
           AS repeated_purchases
FROM copies
GROUP BY ALL
