"""Jobs: the lakehouse layers, bronze/silver/gold stages, refreshes and per-query jobs."""
