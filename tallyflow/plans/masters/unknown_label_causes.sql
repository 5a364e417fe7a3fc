WITH codes AS (
    SELECT dimension, code, count(*) AS lines,
           round(sum((coalesce(sales_turnover, 0) + coalesce(purchase_turnover, 0))::DECIMAL(30, 6)), 2)::DOUBLE
               AS turnover
    FROM master_references
    WHERE __time IS NOT NULL
    GROUP BY ALL
)
SELECT u.dimension, u.code,
       CASE WHEN u.code IS NULL THEN 'null_key'
            WHEN m.code IS NOT NULL THEN 'placeholder'
            WHEN EXISTS (SELECT 1 FROM master_records n WHERE n.dimension = u.dimension
                         AND lower(trim(n.code, ' ')) = lower(trim(u.code, ' '))) THEN 'near_match'
            ELSE 'no_master' END AS cause,
       u.lines, u.turnover
FROM codes u
LEFT JOIN master_records m ON m.dimension = u.dimension AND m.code = u.code
WHERE m.code IS NULL OR m.label = 'UNKNOWN'
