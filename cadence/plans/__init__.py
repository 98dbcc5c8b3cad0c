"""Table builders: the four star profiles, query-first tables, analytics,
quality checks and the end-to-end load jobs."""
