WITH RECURSIVE links AS (
    SELECT code, parent FROM master_links WHERE dimension = 'item_category'
), branches AS (
    SELECT code AS category_code, code AS member FROM links
    UNION
    SELECT b.category_code, l.code FROM branches b JOIN links l ON l.parent = b.member
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY category_code) AS branch_size FROM branches
)
SELECT category_code, month, branch_size, sum(sales)::DOUBLE AS net_sales,
       sum(purchases)::DOUBLE AS net_purchases, sum(transaction_count)::BIGINT AS transactions
FROM sized JOIN stored_rows ON item_category_code_from_item = member
GROUP BY ALL
