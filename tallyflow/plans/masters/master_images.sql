-- Every master message with a keyed image, with its labels cleaned.
WITH images AS (
    SELECT *, if(source_table = 'setup_changes', topic[5:], replace(source_table, '_changes', '')) AS dimension,
           if(source_table = 'setup_changes', image ->> '/Code', image ->> '/No_') AS code
    FROM change_envelopes
    WHERE source_table IN ('item_changes', 'customer_changes', 'vendor_changes')
       OR (source_table = 'setup_changes'
           AND topic IN ('erp.salesperson', 'erp.location', 'erp.item_category', 'erp.product_group'))
), cleaned AS (
    SELECT *, [if(coalesce(lower(trim(v, ' ')), '') IN ('', 'na', 'n/a', 'nav', 'non affecter', 'non affecté'),
                  'UNKNOWN', v)
               FOR v IN json_extract_string(image, ['/Name', '/Description', '/Item Category Code',
                                                    '/Product Group Code', '/City', '/Country_Region Code'])] AS labels
    FROM images
    WHERE code IS NOT NULL
)
SELECT dimension, code,
       if(dimension IN ('item', 'item_category', 'product_group'), labels[2], labels[1]) AS label,
       if(dimension = 'item', labels[3], NULL) AS category_code,
       if(dimension = 'item', labels[4], NULL) AS group_code,
       if(dimension = 'customer', labels[5], NULL) AS city,
       if(dimension = 'customer', labels[6], NULL) AS country,
       CASE dimension WHEN 'customer' THEN image ->> '/Bill-to Customer No_'
            WHEN 'item_category' THEN image ->> '/Parent Category' END AS parent_code,
       op IS NOT DISTINCT FROM 'd' AS deleted, msg_partition, msg_offset, msg_time
FROM cleaned
