SELECT item_no,
       round(sum(if(transaction_type = 'SALE', sales, 0)), 2)::DOUBLE AS sold,
       round(sum(if(transaction_type = 'SALE_RETURN', -sales, 0)), 2)::DOUBLE AS returned,
       round(sum(if(transaction_type = 'PURCHASE', purchases, 0)), 2)::DOUBLE AS bought,
       round(sum(if(transaction_type = 'PURCHASE_RETURN', -purchases, 0)), 2)::DOUBLE AS sent_back,
       if(sold > 0, returned / sold, NULL) AS customer_return_rate,
       if(bought > 0, sent_back / bought, NULL) AS vendor_return_rate
FROM stored_rows
WHERE item_no IS NOT NULL AND transaction_type IN ('SALE', 'SALE_RETURN', 'PURCHASE', 'PURCHASE_RETURN')
GROUP BY item_no
