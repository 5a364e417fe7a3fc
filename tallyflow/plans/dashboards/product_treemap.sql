WITH levels AS (
    SELECT unnest([0, 1, 2, 3]) AS depth, sales, transaction_count,
           [item_category_code_from_item, item_group_code_from_item, item_no] AS codes
    FROM sales_rows
), nodes AS (
    SELECT depth, codes[1:depth] AS path, round(sum(sales), 2)::DOUBLE AS net_sales,
           sum(transaction_count)::BIGINT AS transactions
    FROM levels
    GROUP BY ALL
)
SELECT n.depth, n.path[1] AS category_code, n.path[2] AS group_code, n.path[3] AS item_no, n.net_sales,
       n.transactions, n.net_sales / nullif(p.net_sales, 0) AS parent_share
FROM nodes n
LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.path IS NOT DISTINCT FROM n.path[1:n.depth - 1]
