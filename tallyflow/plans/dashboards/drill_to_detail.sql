SELECT *
FROM stored_history
WHERE year(__time) = 2024 AND location_code = 'L01' AND transaction_type = 'SALE' AND customer_city = 'UNKNOWN'
