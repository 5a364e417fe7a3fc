WITH returned AS (
    SELECT __time AS return_time, document_no, customer_no, item_no, (0 - sum(sales))::DOUBLE AS returned
    FROM stored_rows
    WHERE transaction_type = 'SALE_RETURN'
    GROUP BY ALL
)
SELECT r.*, s.__time AS sale_time, s.document_no AS sale_document_no,
       (r.return_time::DATE - s.day)::INTEGER AS days_since_sale
FROM returned r
LEFT JOIN stored_rows s ON s.transaction_type = 'SALE' AND s.customer_no = r.customer_no
    AND s.item_no = r.item_no AND s.__time <= r.return_time
QUALIFY row_number() OVER (PARTITION BY r.return_time, r.document_no, r.customer_no, r.item_no
                           ORDER BY s.__time DESC, s.document_no DESC NULLS LAST) = 1
