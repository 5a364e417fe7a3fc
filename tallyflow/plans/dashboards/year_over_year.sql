WITH monthly AS (
    SELECT month, location_code, item_category_code_from_item, round(sum(sales), 2) AS sales
    FROM sales_rows
    GROUP BY ALL
)
SELECT m.month, m.location_code, m.item_category_code_from_item, m.sales::DOUBLE AS net_sales,
       p.sales::DOUBLE AS prior_sales, (m.sales - p.sales)::DOUBLE AS change,
       (m.sales - p.sales)::DOUBLE / nullif(p.sales, 0) AS growth
FROM monthly m
LEFT JOIN monthly p ON p.month + INTERVAL 1 YEAR = m.month AND p.location_code IS NOT DISTINCT FROM m.location_code
    AND p.item_category_code_from_item IS NOT DISTINCT FROM m.item_category_code_from_item
