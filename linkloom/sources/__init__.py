"""Data sources and sinks: line-based feeds, stored tables and commit-based tables."""
