"""Data structures and search algorithms that run within a single task on a bounded subset of the data."""
