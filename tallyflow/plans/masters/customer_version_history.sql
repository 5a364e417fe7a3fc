WITH marked AS (
    SELECT *, row_number() OVER log AS place,
           (label, city, country, deleted) IS DISTINCT FROM lag((label, city, country, deleted)) OVER log AS opens
    FROM master_images
    WHERE dimension = 'customer'
    WINDOW log AS (PARTITION BY code ORDER BY msg_partition, msg_offset)
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY code ORDER BY place))::INTEGER AS version_no FROM marked
), versions AS (
    SELECT code AS customer_no, version_no, label AS customer_name, city AS customer_city,
           country AS customer_country, deleted, count(*) AS messages, arg_min(msg_time, place) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_no ORDER BY version_no) AS valid_to FROM versions
