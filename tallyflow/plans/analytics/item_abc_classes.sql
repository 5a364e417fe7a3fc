WITH items AS (
    SELECT item_no, round(sum(sales), 2) AS amount FROM sales_rows WHERE item_no IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, row_number() OVER best AS place, sum(amount) OVER best AS so_far, sum(amount) OVER () AS everything
    FROM items
    WHERE amount > 0
    WINDOW best AS (ORDER BY amount DESC, item_no)
)
SELECT item_no, amount::DOUBLE AS net_sales, place, so_far::DOUBLE / everything AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running
