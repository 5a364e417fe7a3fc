WITH accounts AS (
    SELECT customer_country, customer_no, round(sum(sales), 2) AS amount, count(DISTINCT document_no) AS documents
    FROM stored_rows
    WHERE transaction_type = 'SALE' AND year = 2024 AND customer_no IS NOT NULL
    GROUP BY ALL
)
SELECT customer_country, customer_no, amount::DOUBLE AS sales, avg(amount) OVER country AS country_mean, documents
FROM accounts
WINDOW country AS (PARTITION BY customer_country)
QUALIFY 2 * amount * count(*) OVER country > 3 * sum(amount) OVER country
