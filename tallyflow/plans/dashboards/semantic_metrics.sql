SELECT quarter,
       CASE WHEN transaction_type IN ('SALE', 'SALE_RETURN') THEN 'selling'
            WHEN transaction_type IN ('PURCHASE', 'PURCHASE_RETURN') THEN 'buying' ELSE 'other' END AS flow,
       location_code, sum(sales + purchases)::DOUBLE AS turnover, sum(transaction_count)::BIGINT AS transactions,
       count(DISTINCT document_no) AS documents, count(DISTINCT item_no) AS distinct_items,
       turnover / transactions AS turnover_per_transaction, turnover / nullif(documents, 0) AS turnover_per_document
FROM stored_rows
GROUP BY quarter, flow, location_code
