-- Ledger rows with their transaction type and signed turnover.
SELECT *,
       CASE document_type WHEN 2 THEN 'SALE' WHEN 4 THEN 'SALE_RETURN'
            WHEN 6 THEN 'PURCHASE' WHEN 8 THEN 'PURCHASE_RETURN' ELSE 'OTHER' END AS transaction_type,
       CASE document_type WHEN 2 THEN sales_amount WHEN 4 THEN 0 - abs(sales_amount) ELSE 0 END AS sales_turnover,
       CASE document_type WHEN 6 THEN coalesce(purchase_amount, cost_amount)
            WHEN 8 THEN 0 - abs(coalesce(purchase_amount, cost_amount)) ELSE 0 END AS purchase_turnover
FROM ledger_rows
