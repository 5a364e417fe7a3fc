SELECT year, coalesce(z.lookup_label, 'UNKNOWN') AS zone, coalesce(r.lookup_label, 'UNKNOWN') AS region,
       sum(total_sales_turnover) AS total_sales_turnover, sum(total_purchase_turnover) AS total_purchase_turnover,
       sum(total_quantity) AS total_quantity, sum(transaction_count)::BIGINT AS transaction_count
FROM stored_rows
LEFT JOIN lookup_entries z ON z.lookup_name = 'country_zone' AND z.lookup_key = customer_country
LEFT JOIN lookup_entries r ON r.lookup_name = 'location_region' AND r.lookup_key = location_code
GROUP BY ALL
