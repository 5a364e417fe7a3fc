SELECT code AS customer_no, label AS customer_name, city AS customer_city, country AS customer_country,
       min(code) OVER namesakes AS first_customer_no, count(*) OVER namesakes AS records
FROM master_records
WHERE dimension = 'customer' AND NOT deleted AND label <> 'UNKNOWN'
WINDOW namesakes AS (PARTITION BY lower(trim(label, ' ')), lower(trim(country, ' ')))
QUALIFY records > 1
