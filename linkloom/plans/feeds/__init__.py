"""Named queries on raw feeds."""
