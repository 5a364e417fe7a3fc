-- Every location's sales on every day from the first to the last day with sales rows.
WITH calendar AS (
    SELECT list(DISTINCT location_code) AS locations, min(day) AS first_day,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sales_rows
), padded AS (
    SELECT unnest(locations) AS location_code, day, 0 AS sales FROM calendar
    UNION ALL
    SELECT location_code, day, sales FROM sales_rows
)
SELECT location_code, day, day - (SELECT min(first_day) FROM calendar) AS day_no, sum(sales) AS sales
FROM padded
GROUP BY location_code, day
