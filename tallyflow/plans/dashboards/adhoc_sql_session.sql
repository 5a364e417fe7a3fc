-- The answer to the statement that the job runs when it is given none.
SELECT quarter,
       coalesce((SELECT lookup_label FROM lookup_entries
                 WHERE lookup_name = 'salesperson_team' AND lookup_key = salesperson_code), 'UNKNOWN') AS team,
       sum(sales)::DOUBLE AS net_sales, sum(transaction_count)::BIGINT AS transactions
FROM sales_rows
GROUP BY quarter, team
