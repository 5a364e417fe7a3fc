"""Jobs that serve dashboard queries from the rollup store."""
