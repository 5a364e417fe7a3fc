SELECT *, row_number() OVER (ORDER BY customer_name NULLS LAST) AS label_asc,
       row_number() OVER (ORDER BY customer_name DESC NULLS LAST) AS label_desc,
       row_number() OVER (ORDER BY net_sales, customer_name NULLS LAST) AS metric_asc,
       row_number() OVER (ORDER BY net_sales DESC, customer_name NULLS LAST) AS metric_desc
FROM (SELECT customer_name, round(sum(sales), 2)::DOUBLE AS net_sales FROM sales_rows GROUP BY ALL)
