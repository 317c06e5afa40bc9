"""Change history: incremental merges into stored tables and point-in-time views of sales."""
