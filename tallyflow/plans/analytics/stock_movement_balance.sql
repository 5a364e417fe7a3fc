SELECT item_no, location_code, day, sum(greatest(total_quantity, 0)) AS quantity_in,
       sum(abs(least(total_quantity, 0))) AS quantity_out, sum(sum(total_quantity)) OVER days AS balance,
       (day - lag(day) OVER days)::INTEGER AS idle_days
FROM stored_rows
WHERE item_no IS NOT NULL AND total_quantity IS NOT NULL
GROUP BY item_no, location_code, day
WINDOW days AS (PARTITION BY item_no, location_code ORDER BY day)
