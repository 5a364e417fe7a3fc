-- Three typed rows per ledger message: its before row, its after row and its image.
WITH sides AS (
    SELECT *, unnest(['before', 'after', 'image']) AS side, unnest([before_row, after_row, image]) AS r
    FROM change_envelopes
    WHERE source_table = 'value_entry_changes'
)
SELECT *,
       CASE WHEN json_type(r, '/Entry No_') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(r ->> '/Entry No_' AS BIGINT) END AS entry_no,
       CASE WHEN json_type(r, '/Posting Date') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp(TRY_CAST(r ->> '/Posting Date' AS BIGINT) * 1000) END AS posting_date,
       CASE WHEN json_type(r, '/Document Type') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(r ->> '/Document Type' AS INTEGER) END AS document_type,
       r ->> '/Item No_' AS item_no,
       r ->> '/Source No_' AS source_no,
       TRY_CAST((r -> '/Sales Amount (Actual)') || '' AS DOUBLE) AS sales_amount,
       TRY_CAST((r -> '/Cost Amount (Actual)') || '' AS DOUBLE) AS cost_amount,
       TRY_CAST((r -> '/Purchase Amount (Actual)') || '' AS DOUBLE) AS purchase_amount,
       TRY_CAST((r -> '/Item Ledger Entry Quantity') || '' AS DOUBLE) AS quantity,
       r ->> '/Salespers__Purch_ Code' AS salesperson_code,
       r ->> '/Location Code' AS location_code,
       r ->> '/Document No_' AS document_no
FROM sides
