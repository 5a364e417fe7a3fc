WITH cells AS (
    SELECT grouping(item_category_name) = 1 AS row_total, item_category_name AS row_value,
           grouping(location_code) = 1 AS column_total, location_code AS column_value,
           round(sum(sales), 2)::DOUBLE AS net_sales, if(count(*) > 0, count(DISTINCT customer_no), NULL) AS customers
    FROM sales_rows
    GROUP BY CUBE (item_category_name, location_code)
), header AS (
    SELECT column_total, column_value,
           row_number() OVER (ORDER BY column_total, column_value NULLS LAST)::INTEGER AS column_no
    FROM cells
    WHERE row_total
)
SELECT r.row_total, r.row_value, h.*, c.net_sales, c.customers
FROM cells r
CROSS JOIN header h
LEFT JOIN cells c ON c.row_total = r.row_total AND c.row_value IS NOT DISTINCT FROM r.row_value
                 AND c.column_total = h.column_total AND c.column_value IS NOT DISTINCT FROM h.column_value
WHERE r.column_total
