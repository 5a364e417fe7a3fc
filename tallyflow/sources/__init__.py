"""Sources and sinks: topics, stored tables, CSV files and shared scratch space."""
