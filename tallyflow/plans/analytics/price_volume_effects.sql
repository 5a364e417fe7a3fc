SELECT item_no, CASE WHEN min(year) = 2024 THEN 'new' WHEN max(year) = 2023 THEN 'lost' ELSE 'kept' END AS status,
       sum(if(year = 2023, sales, 0))::DOUBLE AS sales_2023, sum(if(year = 2024, sales, 0))::DOUBLE AS sales_2024,
       sum(if(year = 2023, -total_quantity, 0)) AS units_2023, sum(if(year = 2024, -total_quantity, 0)) AS units_2024,
       if(status = 'kept', sales_2023 * units_2024 / units_2023, sales_2024) - sales_2023 AS volume_effect,
       sales_2024 - sales_2023 - volume_effect AS price_effect
FROM stored_rows
WHERE transaction_type = 'SALE' AND year IN (2023, 2024) AND item_no IS NOT NULL
  AND total_sales_turnover IS NOT NULL AND total_quantity < 0
GROUP BY item_no
