WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM turnover_store
), cells AS (
    SELECT row_no, dimension_name, allowed_value
    FROM numbered UNPIVOT (allowed_value FOR dimension_name IN (COLUMNS(* EXCLUDE (
        row_no, __time, total_sales_turnover, total_purchase_turnover, total_quantity, transaction_count))))
), roles AS (
    SELECT role_name, count(DISTINCT dimension_name) AS dimensions FROM access_rules GROUP BY ALL
), passed AS (
    SELECT role_name, row_no, count(DISTINCT dimension_name) AS dimensions
    FROM cells JOIN access_rules USING (dimension_name, allowed_value)
    GROUP BY ALL
)
SELECT role_name, coalesce(sum(total_sales_turnover), 0) AS net_sales,
       coalesce(sum(total_purchase_turnover), 0) AS net_purchases,
       coalesce(sum(transaction_count), 0)::BIGINT AS transactions, count(DISTINCT document_no) AS documents
FROM roles LEFT JOIN passed USING (role_name, dimensions) LEFT JOIN numbered USING (row_no)
GROUP BY ALL
