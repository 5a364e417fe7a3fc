WITH RECURSIVE links AS (
    SELECT code, parent FROM master_links WHERE dimension = 'customer'
), walks AS (
    SELECT code, [code] AS path, parent FROM links
    UNION ALL
    SELECT w.code, list_append(w.path, l.code), l.parent
    FROM walks w JOIN links l ON l.code = w.parent
    WHERE NOT list_contains(w.path, l.code)
), payers AS (
    SELECT code AS customer_no, path, parent IS NOT NULL AS circular,
           if(parent IS NULL, path[-1], list_min(path[list_position(path, parent):])) AS payer_no
    FROM walks
    WHERE parent IS NULL OR list_contains(path, parent)
), own AS (
    SELECT customer_no, sum(sales) AS sales FROM sales_rows GROUP BY ALL
)
SELECT customer_no, payer_no, circular, (list_position(path, payer_no) - 1)::INTEGER AS hops,
       round(coalesce(sales, 0), 2)::DOUBLE AS net_sales, count(*) OVER payer AS group_size,
       round(sum(coalesce(sales, 0)) OVER payer, 2)::DOUBLE AS group_sales
FROM payers LEFT JOIN own USING (customer_no)
WINDOW payer AS (PARTITION BY payer_no)
