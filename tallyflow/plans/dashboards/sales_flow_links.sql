WITH steps AS (
    SELECT unnest([1, 2]) AS stage, unnest([item_category_name, location_name]) AS origin,
           unnest([location_name, customer_country]) AS target, sales
    FROM stored_rows
    WHERE transaction_type = 'SALE'
), links AS (
    SELECT stage, coalesce(origin, 'UNKNOWN') AS from_node, coalesce(target, 'UNKNOWN') AS to_node,
           sum(sales) AS amount
    FROM steps
    GROUP BY ALL
)
SELECT stage, from_node, to_node, amount::DOUBLE AS sales,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY stage, from_node), 0) AS from_share
FROM links
