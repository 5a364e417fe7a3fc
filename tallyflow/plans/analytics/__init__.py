"""Business reports on sales, customers, purchasing and budgets."""
