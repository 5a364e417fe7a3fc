WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS sent
    FROM budget_upload
    WHERE line_text NOT IN ('', 'period,customer_no,amount,note')
), unquoted AS (
    SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN sent] AS f FROM split
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '\d{13}') THEN epoch_ms(TRY_CAST(f[1] AS BIGINT))::DATE
                WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') THEN TRY_CAST(f[1] AS DATE) END AS day,
           CASE WHEN len(sent) <> 4 OR array_to_string(sent, ',') <> line_text THEN 'bad_shape'
                WHEN day IS NULL THEN 'bad_period'
                WHEN f[2] IS NULL THEN 'no_customer'
                WHEN regexp_full_match(f[3], '-?\d+(\.\d+)?') THEN 'ok'
                ELSE 'bad_amount' END AS status
    FROM unquoted
)
SELECT file_name, line_no, status, if(status = 'ok', day, NULL) AS period,
       if(status = 'ok', f[2], NULL) AS customer_no, if(status = 'ok', TRY_CAST(f[3] AS DOUBLE), NULL) AS amount,
       if(status = 'ok', f[4], NULL) AS note
FROM judged
