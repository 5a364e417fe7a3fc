-- Sets grow one item at a time, each with the list of the baskets that contain it.
WITH RECURSIVE lines AS (
    SELECT DISTINCT document_no, item_no
    FROM stored_rows
    WHERE transaction_type = 'SALE' AND document_no IS NOT NULL AND item_no IS NOT NULL
), limits AS (
    SELECT count(DISTINCT document_no) AS n, greatest(10, n / 10000) AS needed FROM lines
), items AS (
    SELECT item_no, list(document_no) AS holders, count(*) / (SELECT n FROM limits) AS chance
    FROM lines
    GROUP BY item_no
    HAVING count(*) >= (SELECT needed FROM limits)
), grown AS (
    SELECT [item_no] AS item_set, holders, chance FROM items
    UNION ALL
    SELECT list_append(g.item_set, l.item_no), list(l.document_no), g.chance * i.chance
    FROM (SELECT item_set, chance, unnest(holders) AS document_no FROM grown) g
    JOIN lines l ON l.document_no = g.document_no AND l.item_no > g.item_set[-1]
    JOIN items i ON i.item_no = l.item_no
    GROUP BY g.item_set, l.item_no, g.chance, i.chance
    HAVING count(*) >= (SELECT needed FROM limits)
)
SELECT item_set, len(item_set)::INTEGER AS set_size, len(holders) AS baskets,
       len(holders) / (SELECT n FROM limits) AS support, len(holders) / (SELECT n FROM limits) / chance AS lift
FROM grown
WHERE len(item_set) >= 2
