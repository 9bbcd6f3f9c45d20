"""Operators: staging, star schema, analytics tables, dashboard metrics, quality checks, feed merges."""
