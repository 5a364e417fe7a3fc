SELECT year, (row_number() OVER (PARTITION BY year ORDER BY sum(transaction_count) DESC, item_no))::INTEGER AS place,
       item_no, sum(transaction_count)::BIGINT AS transactions
FROM stored_rows
WHERE transaction_type = 'SALE' AND item_no IS NOT NULL
GROUP BY year, item_no
QUALIFY place <= 20
