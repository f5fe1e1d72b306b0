"""Readers and writers for raw tables, landed rate files, database snapshots, exports and persisted tables."""
