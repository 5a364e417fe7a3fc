WITH images AS (
    SELECT entry_no, msg_time, msg_partition, msg_offset, op IS NOT DISTINCT FROM 'd' AS deleted,
           date_trunc('month', posting_date)::DATE AS month,
           coalesce(sales_turnover, 0)::DECIMAL(30, 6) AS sales, coalesce(purchase_turnover, 0)::DECIMAL(30, 6) AS purchases
    FROM classified_rows
    WHERE side = 'image' AND entry_no IS NOT NULL
), finals AS (
    SELECT * FROM images
    QUALIFY row_number() OVER (PARTITION BY entry_no ORDER BY msg_partition DESC, msg_offset DESC) = 1 AND NOT deleted
), reported AS (
    SELECT i.*
    FROM (SELECT DISTINCT entry_no, month FROM images) closed
    JOIN images i ON i.entry_no = closed.entry_no AND i.msg_time < closed.month + INTERVAL 1 MONTH + INTERVAL 5 DAY
    QUALIFY row_number() OVER (PARTITION BY i.entry_no, closed.month ORDER BY msg_partition DESC, msg_offset DESC) = 1
        AND NOT deleted AND i.month = closed.month
)
SELECT month,
       CASE WHEN r.sales = f.sales AND r.purchases = f.purchases THEN 'unchanged'
            WHEN r.sales IS NULL THEN 'added'
            WHEN f.sales IS NOT NULL THEN 'corrected'
            WHEN entry_no IN (SELECT entry_no FROM finals) THEN 'moved'
            ELSE 'deleted' END AS cause,
       count(*) AS entries,
       round(coalesce(sum(r.sales), 0), 2)::DOUBLE AS reported_sales,
       round(coalesce(sum(r.purchases), 0), 2)::DOUBLE AS reported_purchases,
       round(coalesce(sum(f.sales), 0), 2)::DOUBLE AS final_sales,
       round(coalesce(sum(f.purchases), 0), 2)::DOUBLE AS final_purchases
FROM reported r
FULL JOIN finals f USING (entry_no, month)
WHERE month IS NOT NULL
GROUP BY 1, 2
