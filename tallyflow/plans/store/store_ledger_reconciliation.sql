WITH ledger AS (
    SELECT __time::DATE AS day, transaction_type, count(*) AS events,
           round(sum((coalesce(sales_turnover, 0) + coalesce(purchase_turnover, 0))::DECIMAL(30, 6)), 2) AS turnover
    FROM ledger_turnover_lines
    WHERE __time IS NOT NULL
    GROUP BY ALL
), store AS (
    SELECT day, transaction_type, sum(transaction_count)::BIGINT AS events, round(sum(sales + purchases), 2) AS turnover
    FROM stored_rows
    GROUP BY ALL
)
SELECT coalesce(l.day, s.day) AS day, coalesce(l.transaction_type, s.transaction_type) AS transaction_type,
       coalesce(l.events, 0) AS ledger_events, coalesce(s.events, 0) AS stored_events,
       coalesce(l.turnover, 0)::DOUBLE AS ledger_turnover, coalesce(s.turnover, 0)::DOUBLE AS stored_turnover,
       (coalesce(s.turnover, 0) - coalesce(l.turnover, 0))::DOUBLE AS difference,
       coalesce(l.events = s.events AND l.turnover = s.turnover, false) AS agrees
FROM ledger l
FULL JOIN store s ON l.day = s.day AND l.transaction_type = s.transaction_type
