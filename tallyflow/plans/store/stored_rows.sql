-- The stored history with its UTC periods, and with sales and purchases as exact, non-null numbers.
SELECT *, __time::DATE AS day, date_trunc('month', __time)::DATE AS month,
       date_trunc('quarter', __time)::DATE AS quarter, year(__time)::INTEGER AS year,
       coalesce(total_sales_turnover, 0)::DECIMAL(30, 6) AS sales,
       coalesce(total_purchase_turnover, 0)::DECIMAL(30, 6) AS purchases
FROM stored_history
