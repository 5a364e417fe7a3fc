WITH periods AS (
    SELECT *, unnest(['day', 'week']) AS grain, unnest([day, date_trunc('week', day)::DATE]) AS period_start
    FROM sales_rows
), totals AS (
    SELECT grain, period_start, location_code, round(sum(sales), 2)::DOUBLE AS net_sales,
           count(DISTINCT document_no) AS documents
    FROM periods
    GROUP BY ALL
), measured AS (
    SELECT grain, period_start, location_code, unnest(['net_sales', 'documents', 'sales_per_document']) AS metric,
           unnest([net_sales, documents, net_sales / nullif(documents, 0)]) AS value
    FROM totals
), shifted AS (
    SELECT *, (period_start - shift::INTERVAL)::DATE AS prior_start
    FROM measured
    JOIN (VALUES ('day', '1 day'), ('day', '1 week'), ('day', '1 year'), ('week', '52 weeks')) s(grain, shift) USING (grain)
)
SELECT a.grain, shift, a.period_start, a.location_code, a.metric, prior_start, a.value, b.value AS prior_value,
       a.value / nullif(b.value, 0) AS ratio
FROM shifted a
LEFT JOIN measured b ON b.grain = a.grain AND b.period_start = prior_start AND b.metric = a.metric
                    AND b.location_code IS NOT DISTINCT FROM a.location_code
