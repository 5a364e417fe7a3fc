-- The stored sales and customer returns.
SELECT * FROM stored_rows WHERE transaction_type IN ('SALE', 'SALE_RETURN')
