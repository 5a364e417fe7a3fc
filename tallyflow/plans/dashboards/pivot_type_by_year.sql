SELECT year, item_group_name,
       (sum(sales + purchases) FILTER (transaction_type = 'SALE'))::DOUBLE AS sale,
       (sum(sales + purchases) FILTER (transaction_type = 'SALE_RETURN'))::DOUBLE AS sale_return,
       (sum(sales + purchases) FILTER (transaction_type = 'PURCHASE'))::DOUBLE AS purchase,
       (sum(sales + purchases) FILTER (transaction_type = 'PURCHASE_RETURN'))::DOUBLE AS purchase_return,
       sum(transaction_count)::BIGINT AS transactions
FROM stored_rows
GROUP BY ALL
