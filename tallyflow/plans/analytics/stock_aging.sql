-- All that ever left is taken from the oldest receipts.
WITH receipts AS (
    SELECT item_no, location_code, day, DATE '2025-01-01' - day AS age,
           least(quantity_in, sum(quantity_in) OVER (stock ORDER BY day) - sum(quantity_out) OVER stock) AS remaining
    FROM stock_movement_balance
    WHERE day < '2025-01-01'
    WINDOW stock AS (PARTITION BY item_no, location_code)
)
SELECT item_no, location_code, sum(remaining) AS on_hand, min(day) AS oldest_receipt,
       sum(remaining * age) / sum(remaining) AS mean_age_days, sum(if(age > 180, remaining, 0)) AS stale_quantity
FROM receipts
WHERE remaining >= 1e-6
GROUP BY ALL
