WITH items AS (
    SELECT * FROM item_hierarchy_current
), customers AS (
    SELECT * FROM master_records
    WHERE dimension = 'customer' AND [label, city, country] <> ['UNKNOWN', 'UNKNOWN', 'UNKNOWN']
)
SELECT s.* REPLACE (
           coalesce(i.item_name, s.item_name) AS item_name,
           coalesce(i.category_code, s.item_category_code_from_item) AS item_category_code_from_item,
           coalesce(i.category_name, s.item_category_name) AS item_category_name,
           coalesce(i.group_code, s.item_group_code_from_item) AS item_group_code_from_item,
           coalesce(i.group_name, s.item_group_name) AS item_group_name,
           coalesce(c.label, s.customer_name) AS customer_name,
           coalesce(c.city, s.customer_city) AS customer_city,
           coalesce(c.country, s.customer_country) AS customer_country)
FROM stored_history s
LEFT JOIN items i ON i.item_no = if(s.item_category_code_from_item IS NULL, s.item_no, NULL)
LEFT JOIN customers c ON c.code = if(s.customer_name = 'UNKNOWN' AND s.customer_city = 'UNKNOWN'
                                     AND s.customer_country = 'UNKNOWN', s.customer_no, NULL)
WHERE i.item_no IS NOT NULL OR c.code IS NOT NULL
