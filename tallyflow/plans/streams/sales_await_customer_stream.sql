WITH versions AS (
    SELECT * FROM master_images WHERE dimension = 'customer'
), judged AS (
    SELECT msg_partition, msg_offset, source_no AS customer_no, sales_turnover,
           CASE WHEN earliest <= msg_time THEN 'known'
                WHEN earliest <= msg_time + INTERVAL 168 HOUR THEN 'waited'
                ELSE 'expired' END AS outcome,
           greatest(msg_time, least(earliest, msg_time + INTERVAL 168 HOUR)) AS released_at
    FROM classified_rows
    LEFT JOIN (SELECT code, min(msg_time) AS earliest FROM versions GROUP BY code) ON code = source_no
    WHERE side = 'image' AND transaction_type IN ('SALE', 'SALE_RETURN')
), standing AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY code, msg_time ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT judged.*, coalesce(label, 'UNKNOWN') AS customer_name, coalesce(city, 'UNKNOWN') AS customer_city,
       coalesce(country, 'UNKNOWN') AS customer_country
FROM judged
ASOF LEFT JOIN standing ON code = customer_no AND released_at >= msg_time
