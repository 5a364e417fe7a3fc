-- Every turnover line once for each key that applies to its type.
WITH pointers AS (
    SELECT *, unnest(['item', 'location', 'customer', 'salesperson', 'vendor']) AS dimension,
           unnest([item_no, location_code, customer_no, salesperson_code, vendor_no]) AS code
    FROM ledger_turnover_lines
)
SELECT *
FROM pointers
WHERE dimension IN ('item', 'location') OR transaction_type LIKE if(dimension = 'vendor', 'PURCHASE%', 'SALE%')
