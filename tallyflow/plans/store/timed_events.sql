-- The published events that have a valid time.
SELECT msg_time, msg_value, __time,
       unnest(json_transform(body, '{"item_no": "TEXT", "item_name": "TEXT",
           "item_category_code_from_item": "TEXT", "item_category_name": "TEXT",
           "item_group_code_from_item": "TEXT", "item_group_name": "TEXT",
           "customer_no": "TEXT", "customer_name": "TEXT", "customer_city": "TEXT", "customer_country": "TEXT",
           "vendor_no": "TEXT", "vendor_name": "TEXT", "salesperson_code": "TEXT", "salesperson_name": "TEXT",
           "location_code": "TEXT", "location_name": "TEXT", "document_no": "TEXT", "transaction_type": "TEXT"}')),
       TRY_CAST((body -> '/sales_turnover') || '' AS DOUBLE) AS sales_turnover,
       TRY_CAST((body -> '/purchase_turnover') || '' AS DOUBLE) AS purchase_turnover,
       TRY_CAST((body -> '/quantity') || '' AS DOUBLE) AS quantity
FROM feed_messages
WHERE __time IS NOT NULL
