"""Jobs that load, validate and maintain the rollup store."""
