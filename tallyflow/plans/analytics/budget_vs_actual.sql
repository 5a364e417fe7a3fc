WITH budgets AS (
    SELECT customer_no, date_trunc('month', period)::DATE AS month, last(amount ORDER BY file_name, line_no) AS budget
    FROM budget_csv_upload
    WHERE status = 'ok'
    GROUP BY ALL
), actuals AS (
    SELECT customer_no, month, round(sum(sales), 2) AS sales FROM sales_rows GROUP BY ALL
)
SELECT customer_no, month, budget, coalesce(sales, 0)::DOUBLE AS actual, actual - budget AS variance,
       actual / nullif(budget, 0) AS attainment
FROM budgets FULL JOIN actuals USING (customer_no, month)
WHERE customer_no IS NOT NULL AND year(month) = 2024
