WITH totals AS (
    SELECT date_trunc('month', posting_date)::DATE AS month, category_code,
           coalesce(category_name, 'UNKNOWN') AS category_name, count(*) AS entries,
           count(*) - count(cost_amount) AS uncosted_entries,
           round(sum(coalesce(sales_turnover, 0)::DECIMAL(30, 6)), 2) AS sales,
           round(0 - sum(coalesce(cost_amount, 0)::DECIMAL(30, 6)), 2) AS costs
    FROM standing_entries LEFT JOIN item_hierarchy_current USING (item_no)
    WHERE document_type IN (2, 4) AND posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (sales, costs), sales::DOUBLE AS net_sales, costs::DOUBLE AS cost_of_sales,
       (sales - costs)::DOUBLE AS margin, margin / nullif(net_sales, 0) AS margin_rate
FROM totals
