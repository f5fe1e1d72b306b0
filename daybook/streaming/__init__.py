"""Materialized tables that are updated incrementally with Structured Streaming."""
