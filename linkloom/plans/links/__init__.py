"""Named queries on the link graph."""
