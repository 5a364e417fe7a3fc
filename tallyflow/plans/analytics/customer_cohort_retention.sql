WITH bought AS (
    SELECT *, min(month) OVER (PARTITION BY customer_no) AS cohort_month
    FROM stored_rows
    WHERE transaction_type = 'SALE' AND customer_no IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_no) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_no) AS active_customers, active_customers / cohort_size AS retention,
       sum(sales)::DOUBLE AS sales
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
