"""DataFrame-to-DataFrame steps: columns, joins, set operations, summaries and windows."""
