WITH movements AS (
    SELECT DISTINCT ON (msg_value, side) *, if(side = 'after', 1, -1) AS weight
    FROM classified_rows
    WHERE side <> 'image' AND posting_date IS NOT NULL
)
SELECT posting_date::DATE AS day, location_code, transaction_type,
       round(sum(weight * coalesce(sales_turnover, 0)::DECIMAL(24, 6)), 2)::DOUBLE AS net_sales,
       round(sum(weight * coalesce(purchase_turnover, 0)::DECIMAL(24, 6)), 2)::DOUBLE AS net_purchases,
       sum(weight * coalesce(quantity, 0)) AS net_quantity, sum(weight)::BIGINT AS net_entries
FROM movements
GROUP BY ALL
