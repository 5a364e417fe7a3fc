WITH compared AS (
    SELECT d.location_code, d.day, round(d.sales, 2) AS today, sum(round(e.sales, 2)) AS eight_weeks
    FROM daily_location_sales d
    JOIN daily_location_sales e ON e.location_code IS NOT DISTINCT FROM d.location_code
        AND e.day_no % 7 = d.day_no % 7 AND e.day_no BETWEEN d.day_no - 56 AND d.day_no - 7
    WHERE d.day_no >= 56
    GROUP BY ALL
)
SELECT location_code, day, if(8 * today > eight_weeks, 'spike', 'drop') AS alert, today::DOUBLE AS net_sales,
       eight_weeks::DOUBLE / 8 AS baseline, net_sales / baseline AS ratio
FROM compared
WHERE eight_weeks > 0 AND (8 * today > 3 * eight_weeks OR 80 * today < eight_weeks)
