WITH items AS (
    SELECT quarter, item_category_code_from_item, item_no AS item, round(sum(sales), 2) AS sales
    FROM sales_rows
    WHERE item_no IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quarter, item_category_code_from_item ORDER BY sales DESC, item) AS n
    FROM items
)
SELECT quarter, item_category_code_from_item, least(n, 6)::INTEGER AS place, if(n <= 5, item, NULL) AS item_no,
       count(*) AS item_count, sum(sales)::DOUBLE AS net_sales
FROM ranked
GROUP BY ALL
