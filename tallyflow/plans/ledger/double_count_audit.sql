WITH lines AS (
    SELECT date_trunc('month', l.__time)::DATE AS month, l.transaction_type, s.entry_no IS NOT NULL AS standing,
           (coalesce(l.sales_turnover, 0) + coalesce(l.purchase_turnover, 0))::DECIMAL(30, 6) AS turnover
    FROM ledger_turnover_lines l
    LEFT JOIN standing_entries s USING (msg_partition, msg_offset)
    WHERE l.__time IS NOT NULL
)
SELECT month, transaction_type, count(*) AS published_events, count(*) FILTER (standing) AS standing_entries,
       round(sum(turnover), 2)::DOUBLE AS published_turnover,
       round(sum(if(standing, turnover, 0)), 2)::DOUBLE AS standing_turnover,
       (round(sum(turnover), 2) - round(sum(if(standing, turnover, 0)), 2))::DOUBLE AS overstatement
FROM lines
GROUP BY ALL
