WITH keyed AS (
    SELECT *, CASE WHEN topic = 'erp.value_entry' THEN '/Entry No_'
                   WHEN topic IN ('erp.item', 'erp.customer', 'erp.vendor') THEN '/No_'
                   WHEN topic IN ('erp.salesperson', 'erp.location', 'erp.item_category', 'erp.product_group')
                       THEN '/Code' END AS key_field
    FROM change_envelopes
)
SELECT topic, key_field IS NOT NULL AS captured, count(*) AS messages,
       count(image) FILTER (key_field IS NOT NULL) AS rows_written,
       count(image) FILTER (key_field IS NOT NULL AND op = 'd') AS deletes,
       count(DISTINCT json_extract_string(image, key_field))
           FILTER (topic <> 'erp.value_entry' OR json_type(image, '/Entry No_') IN ('BIGINT', 'UBIGINT'))
           AS record_keys
FROM keyed
GROUP BY ALL
