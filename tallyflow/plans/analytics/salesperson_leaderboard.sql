WITH monthly AS (
    SELECT month, salesperson_code,
           first(salesperson_name ORDER BY __time DESC, salesperson_name DESC NULLS LAST) AS salesperson_name,
           round(sum(sales), 2)::DOUBLE AS net_sales, count(DISTINCT customer_no) AS customers
    FROM sales_rows
    WHERE salesperson_code IS NOT NULL
    GROUP BY month, salesperson_code
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month ORDER BY net_sales DESC))::INTEGER AS place FROM monthly
)
SELECT r.*, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.salesperson_code = r.salesperson_code AND p.month + INTERVAL 1 MONTH = r.month
