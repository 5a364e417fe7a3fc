SELECT year, item_category_name, sum(sales)::DOUBLE AS net_sales, sum(purchases)::DOUBLE AS net_purchases,
       net_sales / nullif(sum(sum(sales)) OVER (PARTITION BY year), 0) AS sales_share,
       net_purchases / nullif(sum(sum(purchases)) OVER (PARTITION BY year), 0) AS purchase_share
FROM stored_rows
GROUP BY year, item_category_name
