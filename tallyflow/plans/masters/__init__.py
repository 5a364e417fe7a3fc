"""Master data jobs: current records, version history and hierarchies."""
