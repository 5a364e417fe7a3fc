WITH offers AS (
    SELECT year, item_no, vendor_no, sum(total_purchase_turnover) AS spend, sum(total_quantity) AS quantity
    FROM stored_rows
    WHERE transaction_type = 'PURCHASE' AND item_no IS NOT NULL AND vendor_no IS NOT NULL
      AND total_purchase_turnover > 0 AND total_quantity > 0
    GROUP BY ALL
)
SELECT *, spend / quantity AS unit_price, sum(spend) OVER item / sum(quantity) OVER item AS item_price,
       min(spend / quantity) OVER item AS best_price, unit_price / item_price AS price_index
FROM offers
WINDOW item AS (PARTITION BY year, item_no)
QUALIFY count(*) OVER item >= 2
