"""Utilities that operators use to transfer documents, keys and code between Spark and its Python tasks."""
