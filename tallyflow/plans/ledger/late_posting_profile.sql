WITH entries AS (
    SELECT date_trunc('month', msg_time)::DATE AS arrival_month, location_code, posting_date::DATE AS posted,
           (msg_time::DATE - posting_date::DATE)::INTEGER AS delay
    FROM ledger_rows
    WHERE side = 'image' AND op = 'c' AND posting_date IS NOT NULL
)
SELECT arrival_month, location_code, count(*) AS entries, count(*) FILTER (delay > 0) AS late_entries,
       count(DISTINCT posted) FILTER (delay > 0) AS days_reopened,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM entries
GROUP BY ALL
