WITH images AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS all_images FROM change_envelopes WHERE image IS NOT NULL
), members AS (
    SELECT source_table, topic, msg_partition, msg_offset, msg_time, all_images,
           unnest(json_keys(image)) AS field_name, unnest(json_type(image, '$.*')) AS kind,
           generate_subscripts(json_keys(image), 1) AS place
    FROM images
), fields AS (
    SELECT * EXCLUDE (kind, place), arg_max(kind, place) AS kind FROM members GROUP BY ALL
)
SELECT topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_kind,
       count(*) AS images, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       count(*) / max(all_images) AS share
FROM fields
GROUP BY ALL
