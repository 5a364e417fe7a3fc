WITH marked AS (
    SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY document_no ORDER BY msg_time) + INTERVAL 30 MINUTES
                  AS opens
    FROM timed_events
    WHERE document_no IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY document_no ORDER BY msg_time) AS burst FROM marked
)
SELECT document_no, min(msg_time) AS first_arrival, max(msg_time) AS last_arrival, count(*) AS events,
       count(DISTINCT item_no) AS distinct_items,
       round(sum(coalesce(sales_turnover, 0)::DECIMAL(30, 6)), 2)::DOUBLE AS sales_turnover,
       round(sum(coalesce(purchase_turnover, 0)::DECIMAL(30, 6)), 2)::DOUBLE AS purchase_turnover
FROM numbered
GROUP BY document_no, burst
