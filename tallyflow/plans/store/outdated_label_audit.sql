WITH labelled AS (
    SELECT *, unnest(['item', 'location', 'customer', 'salesperson', 'vendor', 'item_category', 'product_group'])
               AS dimension,
           unnest([item_no, location_code, customer_no, salesperson_code, vendor_no,
                   item_category_code_from_item, item_group_code_from_item]) AS code,
           unnest([item_name, location_name, customer_name, salesperson_name, vendor_name,
                   item_category_name, item_group_name]) AS stored_label
    FROM stored_rows
)
SELECT dimension, code, stored_label, sum(transaction_count)::BIGINT AS events, min(day) AS first_day,
       max(day) AS last_day, label AS current_label
FROM labelled
JOIN master_records USING (dimension, code)
WHERE stored_label IS DISTINCT FROM label
  AND (dimension IN ('item', 'location', 'item_category', 'product_group')
       OR transaction_type IN ('SALE', 'SALE_RETURN') AND dimension <> 'vendor'
       OR transaction_type IN ('PURCHASE', 'PURCHASE_RETURN') AND dimension = 'vendor')
GROUP BY ALL
